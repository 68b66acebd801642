"""Text preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, null text is treated as an empty string, rows with null or duplicate ids are
processed normally, extra columns are ignored regardless of name, and empty input produces an empty
result.

``exact_dedup``   exact deduplication, ignoring whitespace
``near_dedup``    near-duplicate clustering by word shingle overlap
``pii``           personally identifiable information (PII) and words that reveal it
``toxicity``      detection of toxic documents and sentences
``language``      language identification per document
``bpe``           BPE encoding and decoding, with shared passages encoded once
``token_counts``  token counts without the token ids
``token_files``   token id storage in indexed ORC files
``packing``       packing of documents into fixed-length sequences
``neighbours``    nearest neighbour search over embeddings by inner product
``queries``       queries that run each operator on the tables in an input directory
"""
