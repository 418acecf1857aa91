"""Jobs that process the customer master."""

from loadwright.plans.customers.master import clean_text_columns, join_semi_anti

__all__ = [
    "clean_text_columns",
    "join_semi_anti",
]
