"""Readers: raw files or raw-line tables in, typed DataFrames out."""

from kestrel.sources.catalogue import (
    parse_item_pipe_lines,
    parse_movies_csv_lines,
    read_titles_csv,
    read_titles_pipe,
)
from kestrel.sources.exports import (
    RATING_CSV_HEADER,
    drop_header,
    parse_rating_exports,
    rating_export_fields,
    read_ratings_csv,
    read_ratings_text,
)
from kestrel.sources.graph import (
    parse_adjacency_lines,
    parse_name_lines,
    read_adjacency,
    read_vertex_names,
)
from kestrel.sources.records import read_observations, read_people, read_purchases
from kestrel.sources.tables import read_lines, read_table, stream_table

__all__ = [
    "RATING_CSV_HEADER",
    "drop_header",
    "parse_adjacency_lines",
    "parse_item_pipe_lines",
    "parse_movies_csv_lines",
    "parse_name_lines",
    "parse_rating_exports",
    "rating_export_fields",
    "read_adjacency",
    "read_lines",
    "read_observations",
    "read_people",
    "read_purchases",
    "read_ratings_csv",
    "read_ratings_text",
    "read_table",
    "read_titles_csv",
    "read_titles_pipe",
    "read_vertex_names",
    "stream_table",
]
