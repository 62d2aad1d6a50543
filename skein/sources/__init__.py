"""Readers: parquet tables of raw lines and folders of text files."""

from skein.sources.tables import (
    corpus_lines,
    flow_log,
    grade_lines,
    intpair_lines,
    number_lines,
    read_table,
    table_path,
)
from skein.sources.text_files import read_lines, read_lines_with_file

__all__ = [
    "corpus_lines",
    "flow_log",
    "grade_lines",
    "intpair_lines",
    "number_lines",
    "read_lines",
    "read_lines_with_file",
    "read_table",
    "table_path",
]
