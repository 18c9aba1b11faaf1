"""Text corpus preparation for language model training: count, label, filter, deduplicate, mix and pack.

Operators expect documents with an integer `doc_id` and a string `text`, plus `source` or `lang`
where documented. Unless noted otherwise, null text is treated as empty, text is never truncated,
and empty input produces empty output. Other columns are ignored or passed through
regardless of their names, and an output column overwrites any input column with the same name.
"""

from fundloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
