"""Text preprocessing operators for language model training, and predefined queries that use them.

Documents are rows with a BIGINT ``doc_id`` and a STRING ``text``. Unless an operator documents
otherwise, null text is treated as empty, texts are never truncated, empty input produces an empty
result, and other columns pass through unchanged, except that an output column overwrites an input
column of the same name.

The rest of the library does not depend on this package.
"""
