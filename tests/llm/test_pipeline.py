"""The stages of the corpus pipeline on rows with nulls, repeats and ties."""

import pytest

import corpus_pipeline

GOOD = " ".join(f"plain{k}" for k in range(60))
OTHER = " ".join(f"other{k}" for k in range(60))


@pytest.fixture
def docs(spark):
    def make(rows):
        return spark.createDataFrame([(*row, "en") for row in rows], "doc_id long, text string, lang string").repartition(3)

    return make


def kept(frame):
    return sorted(((row.doc_id, row.text) for row in frame.collect()), key=str)


def test_each_row_is_judged_by_its_own_text(spark, docs, tmp_path):
    good = [(k, " ".join(f"plain{(k * j) % 97}" for j in range(1, 40))) for k in range(1, 150)]
    junk = [(k, " ".join(f"BUY{(k * j) % 13}!!!" for j in range(1, 40))) for k in range(150, 300)]
    odd = [(900, good[5][1]), (900, junk[5][1]), (None, good[6][1]), (None, junk[6][1])]
    labels = [(k, int(k < 150)) for k, _ in good + junk]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.good_documents(spark, docs(good + junk + odd), str(tmp_path))
    assert found.columns == ["doc_id", "text", "lang"]
    assert kept(found) == sorted([*good, odd[0], odd[2]], key=str)


def test_one_document_of_each_group_stays(spark, docs):
    rows = [(7, GOOD), (3, GOOD + " more"), (3, GOOD), (None, GOOD), (None, OTHER), (None, OTHER), (5, None), (6, ""), (6, "")]
    found = kept(corpus_pipeline.one_of_each_group(spark, docs(rows), ""))
    assert [row for row in found if row[0] != 3] == sorted([(None, OTHER), (5, None), (6, ""), (6, "")], key=str)
    assert [row[0] for row in found].count(3) == 1


def test_lines_and_packing_keep_every_row(spark, docs):
    rows = [(k, f"menu\nline {k}") for k in range(12)] + [(1, "menu"), (None, "menu\nx"), (20, None)]
    without = corpus_pipeline.without_common_lines(spark, docs(rows).selectExpr("*", "0L n_chars"), "")
    assert kept(without) == sorted([*((k, f"line {k}") for k in range(12)), (1, ""), (None, "x"), (20, "")], key=str)
    packed = corpus_pipeline.packed(spark, without, "").collect()
    assert sum(row.length for row in packed) == sum(row.doc_tokens for row in packed if row.start == 0) and len({row.doc_id for row in packed}) == 14


def test_empty_tables_pass_all_stages(spark, docs, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = docs([(1, "x")]).selectExpr("*", "1L n_chars").where("false")
    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, found, str(tmp_path))
    assert found.count() == 0
