"""Test the credit report jobs against a pure Python reference implementation on the same files."""

import json
import math
import statistics
import time
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import isnull

from tallyhouse.plans.credit import (
    documents,
    models,
    queries,
    reports,
    sql,
    trade_lines,
)
from tallyhouse.plans.credit.snapshot import SNAPSHOT_FIELDS
from tallyhouse.session import session_settings
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.xml_files import read_xml_files
from tallyhouse.streaming.credit import UPLOAD_SCHEMA
from tests import credit_by_hand as by_hand
from tests.credit_files import (
    UNUSABLE_FILES,
    USABLE_FILES,
    RandomReportGenerator,
    borrower_xml,
    tradeline_xml,
    message,
    make_edge_case_uploads,
    report,
)
from tests.support import (
    assert_matches_sql,
    assert_quantile,
    assert_rows,
    get_data_folder,
    get_physical_plan,
    run_queries,
    table,
    write_tables,
)

REFERENCE_BY_QUERY = {
    getattr(queries, name): function
    for name, function in vars(by_hand).items()
    if name.startswith("credit_")
}


def read_reference_uploads(spark, folder):
    return [
        by_hand.Upload(row)
        for row in read_table(spark, folder, "credit_report_files").collect()
    ]


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("credit")
    table(spark, UPLOAD_SCHEMA, make_edge_case_uploads()).write.parquet(
        f"{folder}/credit_report_files.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def odd(spark, odd_folder):
    return read_table(spark, odd_folder, "credit_report_files")


@pytest.fixture(scope="module")
def random_folder(spark, tmp_path_factory):
    monthly_status_path = (
        f"{trade_lines.LINE}/{trade_lines.HISTORY}/MonthlyPayStatus/status"
    )
    fields = [
        *documents.REPORT_FIELDS,
        trade_lines.BALANCE_FIELD,
        monthly_status_path,
        "SB168Frozen/north",
        "Header/SB168Frozen",
    ]
    paths = [
        *(f"{reports.REPORT}/{path}" for path in fields),
        *(f"Snapshot/{name}" for name in SNAPSHOT_FIELDS),
    ]
    uploads_df = table(spark, UPLOAD_SCHEMA, RandomReportGenerator(paths).uploads(500))
    return write_tables(
        tmp_path_factory.mktemp("credit"), credit_report_files=uploads_df
    )


@pytest.fixture(scope="module", params=["odd_folder", "random_folder", "sample"])
def files(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, read_reference_uploads(spark, folder)


@pytest.fixture(scope="module")
def results(spark, files):
    return run_queries(spark, files[0], REFERENCE_BY_QUERY)


@pytest.mark.parametrize("query", REFERENCE_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference(files, results, query):
    assert_rows(results[query].result(), REFERENCE_BY_QUERY[query](files[1]))


def test_cleanup_matches_sql(spark, files):
    assert_matches_sql(
        queries.credit_xml_cleanup(spark, files[0]), sql.CLEAN_FILES, files[0]
    )


def test_validation_assigns_status_to_every_upload(spark, files):
    folder, uploads = files
    result_df = queries.credit_file_validation(spark, folder).select(
        "upload_id", "status", isnull("detail")
    )
    assert_rows(
        result_df,
        [(upload.id, upload.status, upload.status == "ok") for upload in uploads],
    )


def test_rejected_files_are_quarantined_with_raw_text(odd, store):
    validation_df = reports.validate_files(odd.filter("upload_id < 100"), store)
    assert validation_df.filter("status = 'ok'").count() == len(USABLE_FILES)
    assert_rows(
        store.latest(reports.QUARANTINE).select("upload_id", "xml_text"),
        enumerate(UNUSABLE_FILES),
    )


def test_write_documents_preserves_null_fields_and_is_idempotent(odd, store):
    first_run_rows = documents.write_documents(odd, store, by_hand.AS_OF).collect()
    assert_rows(documents.write_documents(odd, store, by_hand.AS_OF), first_run_rows)

    folder = Path(store.folders(documents.DOCUMENTS)[-1].removeprefix("file:"))
    stored_documents = [
        json.loads(line)
        for part_file in folder.glob("part-*")
        for line in part_file.read_bytes().splitlines()
    ]
    assert len(stored_documents) == len(first_run_rows)
    assert {
        len(document.keys() - {"doc_name", "upload_id", "uploaded_at"})
        for document in stored_documents
    } == {50}
    assert [
        document["messages"]
        for document in stored_documents
        if document["doc_name"] == "same"
    ] == [{"3": 1}]


def test_documents_match_reference_in_case_sensitive_session(spark, odd_folder):
    with session_settings(spark, {"spark.sql.caseSensitive": True}):
        documents_df = queries.credit_report_documents(spark, odd_folder)
        assert_rows(
            documents_df,
            by_hand.credit_report_documents(read_reference_uploads(spark, odd_folder)),
        )


def test_writes_documents_from_xml_folder(spark, store, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "retry").mkdir(parents=True)
    (inbox / "one (copy).xml").write_text(
        report(borrower_xml(("Zoë", "Alder"))), encoding="utf-8"
    )
    (inbox / "retry" / "two.xml").write_text(report("\r\n" + message("AD")))
    (inbox / "cut.xml").write_text(report()[:-3])

    documents_df = documents.write_documents(
        read_xml_files(spark, str(inbox)), store, by_hand.AS_OF, file_per_name=True
    )
    assert sorted(path.parent.name for path in Path(store.path).rglob("*.json")) == [
        "name=one (copy)",
        "name=two",
    ]
    expected = [("one (copy)", "Zoë Alder", {}), ("two", None, {"AD": 1})]
    assert_rows(documents_df.select("doc_name", "username", "messages"), expected)
    assert_rows(store.latest(reports.QUARANTINE).select("status"), [("malformed",)])


def test_large_file_is_parsed_without_truncation(spark):
    payload = f"<OriginalData>{'<a & <b>' * 100_000}</OriginalData>"
    xml_text = report(
        payload
        + "".join(
            tradeline_xml(codes=f'<IndustryCode abbreviation="c{n}"/>')
            for n in range(5_000)
        )
    )
    counts_df = trade_lines.count_codes(
        table(spark, UPLOAD_SCHEMA, [(1, "b", "k", datetime(2024, 1, 1), xml_text)])
    )
    assert_rows(
        counts_df,
        [
            (1, "account_type", "Card", 5_000),
            *((1, "industry_code", f"c{n}", 1) for n in range(5_000)),
        ],
    )


def test_validation_accepts_large_and_deeply_nested_xml(spark, store):
    bodies = [
        "<a>" * 50_000 + "</a>" * 50_000,
        "<a " + " ".join(f'f{n}=""' for n in range(20_000)) + "/>",
        f'<a b="{"x" * 3_000_000}"/>',
    ]
    uploads = [(1, "b", "k", datetime(2024, 1, 1), report(body)) for body in bodies]
    assert_rows(
        reports.validate_files(table(spark, UPLOAD_SCHEMA, uploads), store).select(
            "status"
        ),
        [("ok",)] * 3,
    )


def test_tag_case_mismatch_does_not_slow_parsing(spark):
    def measure_runtime(xml_text):
        start_time = time.perf_counter()
        trade_lines.count_codes(
            table(spark, UPLOAD_SCHEMA, [(1, "b", "k", datetime(2024, 1, 1), xml_text)])
        ).collect()
        return time.perf_counter() - start_time

    large_report = report(tradeline_xml() * 6_000)
    assert 5 * measure_runtime(large_report) > measure_runtime(
        large_report.replace("Tradeline", "TradeLine")
    )


def test_rerun_overwrites_trade_line_table(odd, store):
    first_run_rows = trade_lines.store_trade_lines(odd, store).collect()
    assert_rows(trade_lines.store_trade_lines(odd, store), first_run_rows)


def test_count_codes_parses_once_without_shuffle(spark, odd):
    repartitioned_df = odd.repartition(
        spark.sparkContext.defaultParallelism
    ).checkpoint()
    plan = get_physical_plan(trade_lines.count_codes(repartitioned_df))
    assert plan.count("ArrowEvalPython") == plan.count("read_documents(") == 1
    assert "Exchange" not in plan


def test_handles_skewed_borrower_and_long_alias_chain(spark, tmp_path, as_if_large):
    uploaded_at = datetime(2024, 1, 1)
    xml_texts = [
        report(borrower_xml(("A", "Hub"), score=str(600 + n))) for n in range(20)
    ]
    xml_texts += [
        report(borrower_xml(("B", f"n{n}"), ("B", f"n{n + 1}"))) for n in range(20)
    ]
    rows = [
        (n * 17 % 41, "lender", "f.xml", uploaded_at, xml_text)
        for n, xml_text in enumerate(xml_texts)
    ]
    table(spark, UPLOAD_SCHEMA, rows).write.parquet(
        f"{tmp_path}/credit_report_files.parquet"
    )
    uploads = read_reference_uploads(spark, tmp_path)
    assert_rows(
        queries.credit_score_changes(spark, tmp_path),
        by_hand.credit_score_changes(uploads),
    )
    assert_rows(
        queries.credit_borrower_linkage(spark, tmp_path),
        by_hand.credit_borrower_linkage(uploads),
    )


def test_score_quantiles_are_within_rank_tolerance(spark, files):
    folder, uploads = files
    scores_by_month = defaultdict(list)
    for upload in by_hand.usable(uploads):
        if upload.score is not None:
            scores_by_month[upload.uploaded_at.date().replace(day=1)].append(
                upload.score
            )
    result = queries.credit_score_quantiles(spark, folder).collect()
    assert {row.upload_month: row.reports for row in result} == {
        month: len(scores) for month, scores in scores_by_month.items()
    }
    for row in result:
        for percentile in (10, 50, 90):
            assert_quantile(
                row[f"p{percentile}"],
                scores_by_month[row.upload_month],
                percentile / 100,
            )


def test_score_model_outperforms_mean_baseline_on_holdout(spark, sample):
    valid_uploads = by_hand.usable(read_reference_uploads(spark, sample))
    train_mean = statistics.mean(
        u.score
        for u in valid_uploads
        if u.uploaded_at < queries.TRAINING_END and u.score is not None
    )
    result = queries.credit_score_model(spark, sample).collect()
    assert {row.upload_id for row in result} == {
        u.id for u in valid_uploads if u.uploaded_at >= queries.TRAINING_END
    }
    assert all(300 <= row.predicted_score <= 850 for row in result)
    actual, predicted = zip(
        *(
            (row.risk_score, row.predicted_score)
            for row in result
            if row.risk_score is not None
        )
    )
    assert math.dist(actual, predicted) <= 0.75 * math.dist(
        actual, [train_mean] * len(actual)
    )


@pytest.mark.parametrize(
    "train_before", [datetime(2000, 1, 1), datetime(2024, 9, 7), datetime(2025, 1, 1)]
)
def test_score_model_predicts_with_little_or_no_training_data(odd, train_before):
    result = models.predict_scores(odd, train_before).collect()
    assert result and all(300 <= row.predicted_score <= 850 for row in result)


def test_segments_are_compact_with_correct_centroid_distances(spark):
    uploads_df = read_table(spark, get_data_folder("sf0.1"), "credit_report_files")
    features_df = reports.usable_reports(
        uploads_df, snapshot_fields=models.SEGMENT_FIGURES
    ).select("upload_id", "snapshot")
    raw_features = {
        row.upload_id: [by_hand.parse_bigint(text) for text in row.snapshot or [None]]
        for row in features_df.collect()
    }
    raw_features = {
        upload_id: values
        for upload_id, values in raw_features.items()
        if None not in values
    }
    feature_stats = [
        (statistics.fmean(feature), statistics.pstdev(feature))
        for feature in zip(*raw_features.values())
    ]
    scaled_features = {
        upload_id: [(v - mean) / std for v, (mean, std) in zip(values, feature_stats)]
        for upload_id, values in raw_features.items()
    }

    result = models.segment_reports(uploads_df).collect()
    assert sorted(row.upload_id for row in result) == sorted(scaled_features)
    clusters = [
        [scaled_features[row.upload_id] for row in result if row.segment == segment]
        for segment in range(5)
    ]
    assert all(clusters)
    centroids = [
        [statistics.fmean(feature) for feature in zip(*cluster)] for cluster in clusters
    ]
    nearest_centroid_matches = 0
    for row in result:
        distances = [
            math.dist(scaled_features[row.upload_id], centroid)
            for centroid in centroids
        ]
        assert row.distance == pytest.approx(distances[row.segment])
        nearest_centroid_matches += distances[row.segment] == min(distances)
    assert nearest_centroid_matches >= 0.95 * len(result)
    assert statistics.fmean(row.distance**2 for row in result) <= 2.5


@pytest.mark.parametrize("ages", [[], [5], [5, 5], [5, 7, 7]])
def test_segmentation_handles_fewer_reports_than_clusters(spark, ages):
    fixed_attributes = 'TotalAccounts="1" OpenAccounts="1" DerogatoryAccounts="0" NumberOfInquiries="-2"'
    xml_texts = [
        report(snapshot=f'<Snapshot {fixed_attributes} AgeOfCredit="{age}"/>')
        for age in ages
    ]
    uploads_df = table(
        spark,
        UPLOAD_SCHEMA,
        [
            (n, "b", "k", datetime(2024, 1, 1), xml_text)
            for n, xml_text in enumerate(xml_texts)
        ],
    )
    assert [
        row.distance for row in models.segment_reports(uploads_df).collect()
    ] == pytest.approx([0.0] * len(ages))
