"""Operators for any table: the checked zone lookup, top-k, ranks within groups, cross-tabs."""
