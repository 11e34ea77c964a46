"""Column expressions shared by the models and measures.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from marketstar.functions.calendar import day_difference, month_start, months_between_starts
from marketstar.functions.numeric import ratio, tile_of_position
from marketstar.functions.scoring import SEGMENTS, frequency_score, rfm_segment
from marketstar.functions.delivery import on_time_flag

__all__ = ["day_difference", "month_start", "months_between_starts", "ratio", "tile_of_position",
           "SEGMENTS", "frequency_score", "rfm_segment", "on_time_flag"]
