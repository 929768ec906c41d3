"""The model layer as stored in the catalog, built from a small made-up forum."""

from tests.fixtures import golden
from threadlens.plans import build
from threadlens.plans.models import Forum
from threadlens.sources.staging import WorkDir


def test_models_are_stored_with_descriptions(spark, tmp_path):
    posts, comments = golden(spark)
    posts.write.parquet(f"{tmp_path}/submissions.parquet")
    comments.write.parquet(f"{tmp_path}/comments.parquet")
    for _ in range(2):  # a rebuild replaces everything
        rows = build.document_models(spark, str(tmp_path)).collect()
    assert len(rows) == len({(r.relation, r.column_name) for r in rows}) == 20 + 14 + 27 + 6 + 3
    assert all(r.description and r.description.strip() for r in rows)
    by_name = {(r.relation, r.column_name): r for r in rows}
    assert by_name["base_submissions", "upvote_ratio"].data_type == "decimal(3,2)"
    assert by_name["thread_tfidf", "docs_with_word"].data_type == "bigint"
    assert by_name["scored_submissions", "upvotes"].nulls == 1 and by_name["base_comments", "id"].nulls == 0
    kinds = {t.name: (t.tableType, t.description) for t in spark.catalog.listTables() if t.name in build.DESCRIPTIONS}
    assert {name: kind for name, (kind, _) in kinds.items()} == {
        "base_submissions": "VIEW", "base_comments": "VIEW", "scored_submissions": "EXTERNAL", "thread_tfidf": "EXTERNAL", "vocabulary": "EXTERNAL"}
    assert all(description == build.DESCRIPTIONS[name][0] for name, (_, description) in kinds.items())
    report = {r.node: (r.kind, r.rows) for r in build.build_all(spark, str(tmp_path)).collect()}
    assert report["base_submissions"] == ("view", 8) and report["scored_submissions"] == ("table", 8)
    assert report["unique_submission_id"] == ("test", 0) and len(report) == 10


def test_current_stores_are_written_once(spark, tmp_path):
    forum = Forum(*golden(spark)).staged(WorkDir(spark, "models", str(tmp_path)))
    build.store_base_views(forum)
    build.store_core_tables(forum)
    stored = [p.name.rsplit("-", 1)[0] for p in [*tmp_path.iterdir(), *(tmp_path / "models").iterdir()]]
    assert stored.count("post_store") == stored.count("comment_store") == 1
