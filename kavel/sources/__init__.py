"""Readers and writers of the pipeline's tables and message folders."""

from kavel.sources.tables import (
    read_captures, read_listings, read_table, table_path,
)
from kavel.sources.messages import (
    decode_link_messages, decode_record_messages, encode_link_messages,
    encode_record_messages, write_text_messages,
)
