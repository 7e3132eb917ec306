from random import Random

import corpus_pipeline
from tallyhouse.llm.plans import read_table
from tallyhouse.runtime import materialize_as_table
from tests.llm.corpora import documents, random_words, table
from tests.llm.test_toxicity import INSULTS
from tests.support import values


def write_tables(spark, folder, docs, labels, benchmark_items):
    documents(spark, docs, "score", "ids", "digest").write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path, library_tokenizer):
    rng = Random(17)
    texts = {n: " ".join(random_words(rng, 120, 300)) for n in range(200)}
    benchmark_text = " ".join(random_words(rng, 30))
    toxic_ids = set(range(150, 200))
    texts |= {n: f"{texts[n]} {' '.join(INSULTS)}" for n in toxic_ids}
    texts |= {
        4: f"{texts[4]} {benchmark_text}",
        200: texts[1].replace(" ", "\n"),
        201: f"{texts[2]} more",
    }
    texts |= {202: None, 203: "", 204: " ".join(random_words(rng, 100_000))}
    rows = [*texts.items(), (3, texts[3]), (None, "no id")]
    labels = [(n, int(n in toxic_ids)) for n in range(190)] + [(None, 1), (202, None)]
    folder = write_tables(
        spark, tmp_path, rows, labels, [(1, benchmark_text), (2, None)]
    )

    docs_df = read_table(spark, folder, "documents")
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize_as_table(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        removed_by_stage[name], docs_df = (
            set(values(docs_df, "doc_id")) - set(values(filtered_df, "doc_id")),
            filtered_df,
        )
    assert removed_by_stage == {
        "toxicity": toxic_ids,
        "exact_dedup": {200, 203},
        "jaccard_join": {201, None},
        "decontamination": {4},
    }
    remaining_ids = sorted(set(texts).difference(*removed_by_stage.values()))
    token_ids = [library_tokenizer.encode(texts[n] or "").ids for n in remaining_ids]
    expected = [(n, len(ids), ids, True) for n, ids in zip(remaining_ids, token_ids)]
    assert values(corpus_pipeline.tokenize(spark, docs_df, folder)) == expected


def test_empty_tables_pass_through_all_stages(spark, tmp_path, library_tokenizer):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids", "round_trips"]
        and result_df.count() == 0
    )
