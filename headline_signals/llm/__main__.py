"""Entry point for corpus jobs: ``python -m headline_signals.llm JOB --data-dir DIR --result DIR``."""

from headline_signals.cli import main
from headline_signals.llm import queries

_JOBS = (
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.document_languages,
    queries.url_verdicts,
    queries.near_duplicate_groups,
    queries.nearest_vectors,
    queries.chat_texts,
    queries.token_round_trip,
    queries.packed_pieces,
    queries.training_sequences,
    queries.shard_manifest,
)

JOBS = {job.__name__: job for job in _JOBS}

if __name__ == "__main__":
    main(jobs=JOBS, about="Prepare a text corpus for language-model training.")
