"""Column expressions shared by every job; all are built-in Spark functions."""

from tallystar.functions.dates import date_key_of, date_of_key, month_key_of, week_of_year
from tallystar.functions.draws import draw_index, draw_unit, hash_bits
from tallystar.functions.keys import natural_key, trimmed_lower
from tallystar.functions.money import amount_exact, sales_amount

__all__ = [
    "amount_exact", "sales_amount", "date_key_of", "date_of_key", "month_key_of",
    "week_of_year", "natural_key", "trimmed_lower", "draw_index", "draw_unit", "hash_bits",
]
