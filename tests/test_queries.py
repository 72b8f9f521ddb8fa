"""Jobs compared with their expected-result SQL (DuckDB) on the smallest tables and the odd ones."""

import pytest

from compare import compare
from conftest import data_dir
from reelflow.plans import batches, ingest, models, profiles, requests, scoring, topic

EXACT = [
    (ingest.arrival_sequence, ingest.ARRIVAL_SEQUENCE_SQL),
    (ingest.count_batches, ingest.COUNT_BATCHES_SQL),
    (ingest.clean_catalogue_ids, ingest.CLEAN_CATALOGUE_IDS_SQL),
    (ingest.enrich_ratings_with_titles, ingest.ENRICH_RATINGS_WITH_TITLES_SQL),
    (ingest.typed_event_rejects, ingest.TYPED_EVENT_REJECTS_SQL),
    (ingest.enrichment_coverage, ingest.ENRICHMENT_COVERAGE_SQL),
    (ingest.publish_rating_events, ingest.PUBLISH_RATING_EVENTS_SQL),
    (ingest.event_json_round_trip, ingest.EVENT_JSON_ROUND_TRIP_SQL),
    (ingest.intake_reconciliation, ingest.INTAKE_RECONCILIATION_SQL),
    (topic.replay_topic_from_earliest, topic.REPLAY_TOPIC_FROM_EARLIEST_SQL),
    (topic.keep_object_messages, topic.KEEP_OBJECT_MESSAGES_SQL),
    (topic.decode_event_messages, topic.DECODE_EVENT_MESSAGES_SQL),
    (topic.conform_message_schema, topic.CONFORM_MESSAGE_SCHEMA_SQL),
    (topic.write_batch_files, topic.WRITE_BATCH_FILES_SQL),
    (batches.batch_row_counts, batches.BATCH_ROW_COUNTS_SQL),
    (batches.running_batch_totals, batches.RUNNING_BATCH_TOTALS_SQL),
    (batches.trainable_sets, batches.TRAINABLE_SETS_SQL),
    (batches.name_ordered_sets, batches.NAME_ORDERED_SETS_SQL),
    (batches.labelled_prefix_stats, batches.LABELLED_PREFIX_STATS_SQL),
    (batches.batch_summary, batches.BATCH_SUMMARY_SQL),
    (batches.holdout_split, batches.HOLDOUT_SPLIT_SQL),
    (batches.label_likes, batches.LABEL_LIKES_SQL),
    (batches.read_batch_files, batches.READ_BATCH_FILES_SQL),
    (batches.batch_csv_round_trip, batches.BATCH_CSV_ROUND_TRIP_SQL),
    (batches.drop_replayed_rows, batches.DROP_REPLAYED_ROWS_SQL),
    (requests.flatten_request_bodies, requests.FLATTEN_REQUEST_BODIES_SQL),
    (requests.parse_score_requests, requests.PARSE_SCORE_REQUESTS_SQL),
]

NUMERIC = [
    (batches.scale_features, batches.SCALE_FEATURES_SQL),
    (profiles.user_rating_profiles, profiles.USER_RATING_PROFILES_SQL),
    (profiles.movie_rating_summary, profiles.MOVIE_RATING_SUMMARY_SQL),
    (models.fit_rating_regressor, models.FIT_RATING_REGRESSOR_SQL),
    (models.rating_regressor_by_set, models.RATING_REGRESSOR_BY_SET_SQL),
    (models.rating_rmse_by_set, models.RATING_RMSE_BY_SET_SQL),
    (scoring.predict_ratings, models.PREDICT_RATINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_job_equals_expected_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert compare(job(spark, d), d, sql, tol=0.0) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", NUMERIC, ids=[j.__name__ for j, _ in NUMERIC])
def test_numeric_job_close_to_expected_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert compare(job(spark, d), d, sql, tol=1e-7) == []
