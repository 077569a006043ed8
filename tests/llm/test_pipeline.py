import re
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from primaledger.llm import queries
from tests.llm.corpus import (
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    get_executed_plan,
    stored,
    split_words,
)
from tests.llm.test_mixing import reference_targets
from tests.llm.test_simhash import (
    reference_close_pairs,
    reference_fingerprint,
    reference_components,
)


def count_words_by_source(rows: list) -> Counter:
    word_counts = Counter()
    for row in rows:
        word_counts[row.source] += len(split_words(row.text))
    return word_counts


def test_each_stage_output_propagates_to_final_tokens(spark, tables, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs_df, data_dir: stage_inputs.append(docs_df) or stage(
            spark, docs_df, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result_df = corpus_pipeline.run(spark, tables)
    stage_outputs = [*stage_inputs[1:], result_df]
    assert all(
        re.fullmatch(
            r"(.*ColumnarToRow\n\+- )?FileScan parquet .*\n", get_executed_plan(df)
        )
        for df in stage_outputs
    )
    assert all(
        df.dtypes == queries.documents(spark, tables).dtypes
        for df in stage_outputs[:-1]
    )
    filtered, deduplicated, pseudonymized, mixed, tokenized = (
        df.collect() for df in stage_outputs
    )

    retained_ids = {row.doc_id for row in filtered}
    confusion_matrix = Counter(
        (label["quality"], doc_id in retained_ids)
        for doc_id, label in stored(tables, "labels").items()
    )
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )

    min_id_by_fingerprint = {
        reference_fingerprint(row.text): row.doc_id
        for row in sorted(filtered, reverse=True)
    }
    canonical_ids = {
        min(map(min_id_by_fingerprint.get, component))
        for component in reference_components(
            min_id_by_fingerprint, reference_close_pairs(min_id_by_fingerprint)
        ).values()
    }
    assert sorted(deduplicated) == sorted(
        row for row in filtered if row.doc_id in canonical_ids
    ) and len(deduplicated) < len(filtered)

    changed_pairs = [
        (old, new)
        for old, new in zip(sorted(deduplicated), sorted(pseudonymized), strict=True)
        if old != new
    ]
    assert changed_pairs and all(
        old.doc_id == new.doc_id and new.n_chars == len(new.text)
        for old, new in changed_pairs
    )

    sizes = count_words_by_source(pseudonymized)
    sampled_sizes = count_words_by_source(mixed)
    targets = reference_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    )
    tolerance = max(len(split_words(row.text)) for row in pseudonymized) / 2 + 64
    assert set(mixed) < set(pseudonymized) and 1 < max(Counter(mixed).values()) <= 3
    assert all(
        abs(sampled_sizes[source] - target) <= tolerance
        for source, target in targets.items()
    )

    expected = Counter(
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in tokenized) == expected


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, tables):
    docs_df = make_edge_case_corpus(spark)
    stage_outputs = [
        stage(spark, docs_df, tables) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_outputs[:-1])
    input_rows = set(docs_df.collect())
    filtered, deduplicated, pseudonymized, mixed, tokenized = (
        df.collect() for df in stage_outputs
    )
    assert set(filtered + deduplicated + mixed) <= input_rows == set(pseudonymized)
    assert all(split_words(row.text) for row in filtered + mixed) and len(
        pseudonymized
    ) == len(tokenized) == len(make_edge_case_rows())


def test_stages_handle_empty_input(spark, tables):
    assert [
        stage(spark, make_corpus(spark, []), tables).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5


def test_cli_requires_pseudonym_key(spark, tables, tmp_path, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main([tables, str(tmp_path / "tokens")])
    assert (
        queries.PSEUDONYM_KEY_CONF in capsys.readouterr().err
        and not (tmp_path / "tokens").exists()
    )
