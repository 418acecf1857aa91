"""Brute-force Python reference implementations of jobs that are awkward to express in SQL.

Each takes the source table directory and returns the expected rows for the job of the same name.
"""

from tests.brute_force import conversions, mappings, staff

EXPECTED = {
    name: getattr(module, name)
    for module in (staff, mappings, conversions)
    for name in module.__all__
}
