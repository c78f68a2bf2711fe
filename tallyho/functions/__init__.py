"""Column expressions shared by the operators."""

from tallyho.functions.keys import joined_key
from tallyho.functions.parsing import digits_fit, fail_unless, field, parse_digits, split_all
from tallyho.functions.text import SEPARATORS, TOKEN_REGEX, is_palindrome, tokens

__all__ = [
    "SEPARATORS",
    "TOKEN_REGEX",
    "digits_fit",
    "fail_unless",
    "field",
    "is_palindrome",
    "joined_key",
    "parse_digits",
    "split_all",
    "tokens",
]
