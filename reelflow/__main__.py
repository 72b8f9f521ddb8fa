"""Command line: run one job over a data folder.

    python -m reelflow train_model_sets /data/ratings-folder --output /data/out/metrics
    python -m reelflow predict_ratings /data/ratings-folder --show 20

Without ``--output`` the first rows are shown. The session comes from
``spark-submit`` settings when launched that way, else a local one is built.
"""

from __future__ import annotations

import argparse
import sys

from reelflow.plans import batches, ingest, models, profiles, requests, scoring, topic
from reelflow.session import build_session
from reelflow.streaming import jobs as streaming

JOBS = {
    "arrival_sequence": ingest.arrival_sequence,
    "count_batches": ingest.count_batches,
    "clean_catalogue_ids": ingest.clean_catalogue_ids,
    "enrich_ratings_with_titles": ingest.enrich_ratings_with_titles,
    "typed_event_rejects": ingest.typed_event_rejects,
    "enrichment_coverage": ingest.enrichment_coverage,
    "publish_rating_events": ingest.publish_rating_events,
    "encode_events_json": ingest.encode_events_json,
    "intake_reconciliation": ingest.intake_reconciliation,
    "replay_topic_from_earliest": topic.replay_topic_from_earliest,
    "keep_object_messages": topic.keep_object_messages,
    "decode_event_messages": topic.decode_event_messages,
    "conform_message_schema": topic.conform_message_schema,
    "write_batch_files": topic.write_batch_files,
    "batch_summary": batches.batch_summary,
    "labelled_prefix_stats": batches.labelled_prefix_stats,
    "holdout_split": batches.holdout_split,
    "read_batch_files": batches.read_batch_files,
    "train_model_sets": models.train_model_sets,
    "model_set_report": models.model_set_report,
    "rating_regressor_by_set": models.rating_regressor_by_set,
    "save_model_sets": models.save_model_sets,
    "segment_centres": models.segment_centres,
    "ratings_to_model_sets": models.ratings_to_model_sets,
    "predict_likes": scoring.predict_likes,
    "predict_ratings": scoring.predict_ratings,
    "assign_segments": scoring.assign_segments,
    "score_like_requests": scoring.score_like_requests,
    "score_rating_requests": scoring.score_rating_requests,
    "score_segment_requests": scoring.score_segment_requests,
    "write_prediction_envelopes": scoring.write_prediction_envelopes,
    "user_rating_profiles": profiles.user_rating_profiles,
    "segment_users": scoring.segment_users,
    "parse_score_requests": requests.parse_score_requests,
    "ingest_topic_to_batches": streaming.ingest_topic_to_batches,
    "stream_score_requests": streaming.stream_score_requests,
    "retrain_as_batches_close": streaming.retrain_as_batches_close,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelflow", description="Run one reelflow job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the job's Parquet tables")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--master", help="Spark master for a session built here (default: from the launcher)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
