"""Column -> Column expressions. Every function here stays on the JVM (no Python UDFs)."""

from shoplens.functions.dates import (ACTION_TIME_FORMAT, as_date, date_shift, day_key, day_range,
                                      days_between, digits_stamp, epoch_millis, minute_key,
                                      minutes_between_capped, parse_day_prefix, parse_time,
                                      past_days)
from shoplens.functions.formatting import format_decimal, shortest_double_text
from shoplens.functions.hashing import hash_split, hex_decode, hex_encode, md5_hex, md5_int
from shoplens.functions.net import ip_to_long, is_ip, is_public_ip
from shoplens.functions.parsing import (UNIT_SEP, app_config_line, decimal_to_bigint, int_or_default,
                                        is_decimal_text, json_get, kv_value)
from shoplens.functions.text import (count_ones, jaccard_distance, remove_words, strip_separators,
                                     tagged_words, term_tokens, to_fullwidth, to_halfwidth,
                                     word_tokens)

__all__ = [
    "ACTION_TIME_FORMAT", "as_date", "day_key", "day_range", "digits_stamp", "epoch_millis",
    "parse_day_prefix", "parse_time", "format_decimal",
    "shortest_double_text", "hash_split", "hex_decode", "hex_encode", "md5_hex", "md5_int",
    "ip_to_long", "is_ip", "is_public_ip", "UNIT_SEP", "decimal_to_bigint", "int_or_default",
    "is_decimal_text", "app_config_line", "kv_value",
    "count_ones", "remove_words", "jaccard_distance", "strip_separators", "tagged_words",
    "date_shift", "days_between", "minute_key", "minutes_between_capped", "past_days", "json_get",
    "term_tokens", "to_fullwidth", "to_halfwidth", "word_tokens",
]
