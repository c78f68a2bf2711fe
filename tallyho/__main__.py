"""``python -m tallyho ...`` runs the command-line launcher."""

import sys

from tallyho.cli import main

sys.exit(main())
