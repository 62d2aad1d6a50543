"""Writers: sorted tab-separated text, routed outputs, typed tables."""

from skein.sinks.text import run_stamp, tsv_line, write_routed_tsv, write_sorted_lines, write_sorted_tsv
from skein.sinks.tables import write_table

__all__ = [
    "run_stamp",
    "tsv_line",
    "write_routed_tsv",
    "write_sorted_lines",
    "write_sorted_tsv",
    "write_table",
]
