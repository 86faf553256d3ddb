"""Column expressions shared by the operators.

All of them are built from Spark SQL functions and stay inside whole-stage
code generation, except ``fold_search_text``, which needs Unicode NFKC
normalisation that Spark does not provide and runs as an Arrow-batched
pandas UDF.
"""

from trailmark.functions.payload import decode_payload, encode_payload, payload_kind, payload_text
from trailmark.functions.querystring import query_string_members, query_string_payload
from trailmark.functions.text import fold_search_text
from trailmark.functions.timeparse import event_time, routable

__all__ = [
    "decode_payload",
    "encode_payload",
    "event_time",
    "fold_search_text",
    "payload_kind",
    "payload_text",
    "query_string_members",
    "query_string_payload",
    "routable",
]
