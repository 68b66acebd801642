"""Entry point for `python -m tillscope.llm`: register the corpus queries and run the CLI."""

import sys

from tillscope import cli
from tillscope.commands import job, report
from tillscope.llm import queries

REPORTS = (
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.personal_data,
    queries.toxicity_scores,
    queries.document_languages,
    queries.bpe_round_trip,
    queries.document_token_counts,
    queries.packed_documents,
    queries.similar_embeddings,
)

if __name__ == "__main__":
    for query in REPORTS:
        report(query)
    job(queries.token_file_round_trip)
    sys.exit(cli.main())
