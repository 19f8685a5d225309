"""CLI entry point for the corpus commands: ``python -m drawledger.llm --help``."""

from drawledger.cli import main
from drawledger.llm import queries

COMMANDS = (
    queries.archived_pages,
    queries.packed_pieces,
    queries.duplicate_classes,
    queries.document_fingerprints,
    queries.language_model_scores,
    queries.personal_data,
    queries.token_length_histogram,
    queries.benchmark_leaks,
    queries.quality_scores,
    queries.toxicity_scores,
)

if __name__ == "__main__":
    main(functions=COMMANDS)
