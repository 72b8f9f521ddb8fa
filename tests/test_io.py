from conftest import data_dir


def test_request_scoring_can_fail_on_invalid(spark, scratch):
    import pytest
    from reelflow.plans.scoring import score_requests
    # made-up request log with one malformed body
    reqs = spark.createDataFrame([(1, "rating", '{"userId": 1, "movieId": 2}'), (2, "rating", "{bad")],
                                 "request_id long, task string, body string")
    model = {"rating": {"intercept": 1.0, "coefficients": [0.0, 0.0]}}
    assert score_requests(spark, reqs, model, "rating", f"{scratch}/a").count() == 1
    with pytest.raises(ValueError):
        score_requests(spark, reqs, model, "rating", f"{scratch}/b", on_invalid="error")
