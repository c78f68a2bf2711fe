"""Lazy DataFrame operators: corpus counts, ballot tallies, cross-election
pairing, county leaders and result-file checks."""
