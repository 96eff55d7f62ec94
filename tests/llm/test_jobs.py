"""End-to-end CLI test, from raw documents to tokenized training data."""

from kinloom.__main__ import main
from kinloom.llm.__main__ import MODULES
from kinloom.llm.token_files import read_token_files
from tests.llm.support import random_text, token_ids, write_tables
from tests.support import collect_rows


def test_cli_cleans_packs_and_tokenizes_corpus(spark, tmp_path):
    def run_cli(command):
        main(command.replace("~", str(tmp_path)).split(), spark, MODULES)

    passage = random_text("passage", 40)
    clean_texts = [random_text(1, 200), random_text(2, 200)]
    texts = [
        f"{clean_texts[0]} {passage}",
        f"{passage} {clean_texts[1]}",
        f"{passage} {clean_texts[1]}",
        "short",
        random_text(3, 200),
    ]
    documents = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)
    ]
    write_tables(
        tmp_path,
        {
            "documents": documents,
            "benchmark": [(1, random_text(3, 10))],
            "pages": [(1, "a://b", "<p>")],
        },
    )
    run_cli(
        "run-clean --documents ~/documents.parquet --benchmark ~/benchmark.parquet --output ~/clean"
    )
    run_cli("run-pack --documents ~/clean --output ~/packed")
    run_cli("run-tokenize --documents ~/clean --output ~/tokens")
    run_cli("archived-pages --data-dir ~ --folder ~/archives --save-to ~/report")
    run_cli("run-assemble-captures --archives ~/archives --output ~/captures")

    assert [
        row["text"]
        for row in collect_rows(
            spark.read.parquet(f"{tmp_path}/clean").orderBy("doc_id")
        )
    ] == clean_texts
    [sequence] = collect_rows(spark.read.parquet(f"{tmp_path}/packed"))
    tokens_by_doc_id = {
        row["doc_id"]: row["ids"]
        for row in collect_rows(read_token_files(spark, f"{tmp_path}/tokens"))
    }
    assert sequence["ids"] == b"".join(
        tokens_by_doc_id[chunk["doc_id"]] for chunk in sequence["pieces"]
    )
    assert len(sequence["ids"]) == 4 * sum(map(len, token_ids(clean_texts)))
    assert spark.read.parquet(f"{tmp_path}/captures").first().response.payload == b"<p>"
