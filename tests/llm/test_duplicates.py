"""Tests for exact, line, shingle and embedding deduplication against brute-force references."""

import hashlib
import re
import time
from collections import Counter, defaultdict
from itertools import combinations, product
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundloom.llm import (
    arrays,
    fuzzy_lines,
    linking,
    meetings,
    minhash,
    passages,
    queries,
    repeats,
    sorted_projections,
)
from fundloom.llm.digest_index import DigestIndex, text_digests
from fundloom.llm.edit_distance import edit_distance, within_edits
from fundloom.llm.fuzzy_lines import LineSimilarity, remove_duplicate_lines
from fundloom.llm.minhash import ShingleSimilarity, near_duplicates
from fundloom.llm.sorted_projections import CosineSearch, find_near_duplicate_vectors
from fundloom.operators.columns import create_literal_df
from fundloom.sources import files
from tests.building import sorted_tuples
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    reference_components,
    mistyped,
    make_text,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(linking, "_PROBES_PER_TILE", 8)
    monkeypatch.setattr(linking, "_MEMBERS_PER_TILE", 32)
    monkeypatch.setattr(sorted_projections, "_PROBES_PER_TILE", 16)


def digests(spark, rows):
    return text_digests(with_conflicting_columns(documents(spark, rows)))


def test_digest_index_keeps_max_id_from_first_batch(spark, tmp_path, monkeypatch):
    long_text = "long " * 200_000
    first_df = digests(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (2, "a"),
            (3, None),
            (4, ""),
            (5, "A"),
            (None, "a"),
            (6, long_text),
        ],
    )
    second_df = digests(
        spark, [(9, "a"), (7, "a "), (None, "new"), (8, long_text + "!")]
    )
    assert DigestIndex(spark, str(tmp_path), buckets=4).append(
        "empty", digests(spark, [])
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "rename", lambda *_: 1 / 0)
        DigestIndex(spark, str(tmp_path)).append("stopped", second_df)
    assert DigestIndex(spark, str(tmp_path)).append("first", first_df)
    DigestIndex(spark, str(tmp_path)).close()

    index = DigestIndex(spark, str(tmp_path))
    assert index.append("second", second_df) and not index.append("second", first_df)
    index.compact()
    assert sorted_tuples(index.entries(), "keep_id") == [
        (None,),
        (2,),
        (4,),
        (5,),
        (6,),
        (7,),
        (8,),
    ]
    columns = "doc_id", "keep_id", "group_size", "kept"
    assert sorted_tuples(index.verdicts(first_df), *columns) == [
        *[(None, 2, 4, False), (1, 2, 4, False), (2, 2, 4, True), (2, 2, 4, True)],
        *[(3, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True), (6, 6, 1, True)],
    ]
    expected = [
        (None, None, 1, True),
        (7, 7, 1, True),
        (8, 8, 1, True),
        (9, 2, 1, False),
    ]
    assert sorted_tuples(index.verdicts(second_df), *columns) == expected
    assert (
        second_df.filter("doc_id = 9").first().digest == hashlib.sha256(b"a").digest()
    )


def test_anti_join_does_not_shuffle_digest_index(spark, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    batch_df = digests(spark, [(1, "a"), (2, "b")])
    index.append("first", batch_df)
    index.unseen(batch_df).explain()
    plan = capsys.readouterr().out
    assert re.search(r"SortMergeJoin .*LeftAnti", plan)
    assert re.search(
        r"\+- Sort \[digest.*\n(.*(Project|Filter).*\n)*.*FileScan.*Bucketed: true",
        plan,
    )


def test_repeated_values_are_found_within_and_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_VALUES_PER_TASK", 5000)
    df = spark.range(60_000, numPartitions=3).selectExpr(
        "xxhash64(if(id % 3 = 0, 0, id % 59900)) AS key"
    )
    expected = sorted(
        value for value, count in Counter(sorted_tuples(df)).items() if count > 1
    )
    assert (
        len(expected) > 30
        and sorted_tuples(repeats.repeated_values(df, "key")) == expected
    )


def shingle_groups(rows, width):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
        } - {()}
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), shared in overlaps.items()
        if 100 * shared >= 80 * (len(shingles[a]) + len(shingles[b]) - shared)
    ]
    components = reference_components(shingles, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


def test_near_duplicates_match_brute_force_for_large_cluster_near_threshold(
    spark, small_tiles
):
    base = make_text(150, "base")
    chain = [make_text(200, "chain")]
    for step in range(12):
        chain.append(replace_words(chain[-1], 3, step))
    cluster = [replace_words(base, 1 + i % 4, i) for i in range(160)]
    prefixed_texts = [
        f"{make_text(70, 'shared')} {make_text(12, i)}" for i in range(40)
    ]
    numeric_texts = [
        " ".join(map(str, range(start, stop)))
        for start, stop in [(0, 104), (0, 84), (200, 304), (200, 283)]
    ]
    long_texts = [
        make_text(40_000, "long"),
        replace_words(make_text(40_000, "long"), 500, 1),
        make_text(40_000, "other"),
    ]
    texts = [
        *cluster,
        *chain,
        *prefixed_texts,
        *numeric_texts,
        *long_texts,
        *EDGE_CASE_TEXTS * 2,
        "Two Words",
        "two\twords",
        "É",
        "é",
    ]
    rows = [(i * 37 % 1009 - 500, text) for i, text in enumerate(texts)]
    assert sorted_tuples(
        near_duplicates(with_conflicting_columns(documents(spark, rows)))
    ) == shingle_groups(rows, 5)


def test_near_duplicates_match_brute_force_on_sample_data(spark, sample):
    rows = sorted_tuples(
        queries.read_table(spark, sample, "documents"), "doc_id", "text"
    )
    assert sorted_tuples(queries.shingle_duplicates(spark, sample)) == shingle_groups(
        rows, 2
    )


def test_near_duplicates_with_null_and_duplicate_ids(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "A B"), (2, "c")]
    expected = [
        (None, 1, None, True),
        (1, 1, 1, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (2, 1, 2, True),
    ]
    assert sorted_tuples(near_duplicates(documents(spark, rows))) == expected
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_lsh_buckets_near_duplicates_once_per_half_key_and_separates_chance_collisions(
    spark,
):
    duplicate_rows = [(node, [i << 56 | 1 for i in range(18)]) for node in range(100)]
    unrelated_rows = [(node, [node // 2, 1 << 56 | 2]) for node in range(100, 200)]
    buckets = defaultdict(list)
    items_df = create_literal_df(
        spark, duplicate_rows + unrelated_rows, "node bigint, halves array<bigint>"
    )
    for bucket, node in sorted_tuples(minhash._build_lsh_keys(items_df)):
        buckets[bucket].append(node)
    assert sorted(buckets.values()) == [list(range(100))] * 17 + [
        [node, node + 1] for node in range(100, 200, 2)
    ]


def test_half_key_collision_rate_matches_theory():
    similarity = ShingleSimilarity(width=1)
    sides = [
        [
            " ".join(f"{n}.{word}" for word in range(start, start + 90))
            for n in range(300)
        ]
        for start in (0, 10)
    ]
    left, right = (
        arrays.to_matrix(similarity.signatures(pa.array(side))["halves"])
        for side in sides
    )
    assert (left == right).mean() == pytest.approx(0.8**3, abs=0.02)
    assert (left == right).sum(axis=1).var() == pytest.approx(
        18 * 0.512 * 0.488, rel=0.25
    )
    assert similarity.miss_rate(0.8) < 1e-4


def reference_edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@given(
    st.lists(
        st.tuples(*[st.text("abé", max_size=size) for size in (40, 6, 6)]), max_size=4
    )
)
def test_edit_distance_matches_reference_implementation(parts):
    left, right = ("".join(part[0] + part[side] for part in parts) for side in (1, 2))
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    assert within_edits(left, right, distance) and not within_edits(
        left, right, distance - 1
    )


def fingerprint_blocks(likeness, lines):
    return arrays.to_matrix(likeness.fingerprints(pa.array(lines))["sketch"]).view(
        np.uint32
    )


@pytest.mark.parametrize("length", [12, 40, 400])
def test_fingerprint_blocks_collide_for_one_word_edits_but_not_unrelated_lines(length):
    similarity = LineSimilarity()
    lines = [make_text(length, seed) for seed in range(400)]
    original_blocks = fingerprint_blocks(similarity, lines)
    edited_blocks = fingerprint_blocks(
        similarity, [replace_words(line, 1, seed) for seed, line in enumerate(lines)]
    )
    assert (original_blocks == edited_blocks).any(axis=1).mean() > 0.92
    assert not (original_blocks[1:] == edited_blocks[:-1]).any()


def test_line_dedup_matches_brute_force(spark, small_tiles):
    similarity = LineSimilarity()
    lines = [replace_words(make_text(16 + i % 5, i % 5), i % 4, i) for i in range(240)]
    lines += [make_text(10, f"own {i}") for i in range(60)]
    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if 100 * edit_distance(lines[a], lines[b])
        <= 15 * max(len(lines[a]), len(lines[b]))
    ]
    components = reference_components(range(len(lines)), edges)
    assert 65 <= len(set(components.values())) < len(set(lines)) - 80

    rows = [
        (start, "\n".join(lines[start : start + 3]))
        for start in range(0, len(lines), 3)
    ]
    retained = {
        doc_id: [lines[i] for i in range(doc_id, doc_id + 3) if components[i] == i]
        for doc_id, _ in rows
    }
    deduped_df = remove_duplicate_lines(documents(spark, rows), similarity)
    expected = [
        (doc_id, "\n".join(doc_lines), 3 - len(doc_lines))
        for doc_id, doc_lines in retained.items()
    ]
    assert sorted_tuples(deduped_df, "doc_id", "text", "n_removed") == expected


def test_line_dedup_detects_duplicates_with_up_to_15_percent_edits(spark):
    # Synthetic lines, each paired with a deliberately corrupted copy.
    corruptions = {
        "words": lambda line, edits, seed: replace_words(
            line, max(edits // 7, 1), seed
        ),
        "typos": mistyped,
        "shift": lambda line, edits, seed: line[edits // 2 :]
        + make_text(edits, seed, "cc")[: edits // 2],
        "steps": lambda line, edits, _: re.sub(
            f"(.{{{len(line) // edits - 1}}}).", r"\1x", line
        ),
    }
    lengths, lines = (7, 14, 45, 150), []
    cases = [*product(["words", "typos", "shift"], lengths, (5, 10, 15), range(40))]
    # Evenly spaced typos at 15 percent are the documented worst case: some pairs never become candidates.
    cases += product(["steps"], lengths, (5, 10), range(40))
    for seed, (kind, length, percent, _) in enumerate(cases):
        line = make_text(length, f"line {seed}", "bb")
        lines += [line, corruptions[kind](line, len(line) * percent // 100, seed)]
    removed = dict(
        sorted_tuples(
            remove_duplicate_lines(documents(spark, enumerate(lines))),
            "doc_id",
            "n_removed",
        )
    )

    normalized = LineSimilarity().normal_forms(pa.array(lines))
    hits_by_case = defaultdict(list)
    for i, (case, left, right) in enumerate(
        zip(cases, normalized[::2], normalized[1::2])
    ):
        is_similar = 100 * edit_distance(left, right) <= 15 * max(len(left), len(right))
        assert removed[2 * i] == 0 and removed[2 * i + 1] <= is_similar
        if is_similar:
            hits_by_case[case[:3]].append(removed[2 * i + 1])
    assert len(hits_by_case) == 44
    assert {
        case: hits.count(0) for case, hits in hits_by_case.items() if not all(hits)
    } == {}


def test_passage_keys_emit_rows_only_for_prefiltered_pairs_and_large_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(meetings, "_NODE_BITS", 7)
    monkeypatch.setattr(meetings, "_NODES_PER_BLOCK", 200)
    # Synthetic lines: one large cluster, clusters of four, and dissimilar lines with a shared prefix.
    lines = [replace_words(make_text(30, "crowd"), 1, i) for i in range(300)]
    lines += [mistyped(make_text(5 + i % 40, i % 40), i % 9, i) for i in range(160)]
    lines += [
        f"{make_text(6, f'opening {i % 9}')} {make_text(30, f'own {i}', 'bb')}"
        for i in range(90)
    ]
    similarity = LineSimilarity()
    nodes_by_key = defaultdict(set)
    fingerprints = similarity.fingerprints(pa.array(lines))
    sketches = np.hstack(
        [arrays.to_matrix(fingerprints[name]) for name in ("sketch", "outline")]
    )
    offsets, keys = similarity.passage_keys(fingerprints["form"])
    for node, key in zip(arrays.row_indices(offsets).tolist(), keys.tolist()):
        nodes_by_key[key].add(node)
    distinct_buckets = {tuple(sorted(nodes)) for nodes in nodes_by_key.values()}
    large_buckets = {
        nodes for nodes in distinct_buckets if len(nodes) > meetings._CROWD
    }
    pairs = np.array(
        sorted(
            {
                pair
                for nodes in distinct_buckets - large_buckets
                for pair in combinations(nodes, 2)
            }
        )
    )
    differences = np.bitwise_xor(*sketches[pairs.T]).view(np.uint64)
    is_candidate = (
        similarity.screen(
            differences, fingerprints["size"][pairs.T], np.full(len(pairs), -1)
        )
        >= 0
    )
    assert large_buckets and 100 < is_candidate.sum() < len(pairs) - 100

    rows = list(
        zip(
            range(len(lines)),
            fingerprints["size"].tolist(),
            sketches.tolist(),
            fingerprints["form"].to_pylist(),
        )
    )
    items_df = create_literal_df(
        spark, rows, "node bigint, size bigint, sketch array<bigint>, form string"
    )
    buckets = defaultdict(tuple)
    for bucket, node in sorted_tuples(
        meetings.build_prefiltered_buckets(
            items_df, similarity.passage_keys, similarity, similarity.percent
        )
    ):
        buckets[bucket] += (node,)
    assert (
        sorted(list(nodes) for nodes in buckets.values() if len(nodes) == 2)
        == pairs[is_candidate].tolist()
    )
    assert {nodes for nodes in buckets.values() if len(nodes) != 2} == large_buckets


def test_shards_cover_every_key_once_and_colocate_equal_keys():
    similarity = LineSimilarity()
    texts = pa.array([make_text(1 + i % 170, i % 7) for i in range(600)])

    def get_key_node_pairs(shard):
        offsets, keys = similarity.passage_keys(texts, shard)
        return list(zip(keys.tolist(), arrays.row_indices(offsets).tolist()))

    all_pairs = get_key_node_pairs(None)
    shards = [get_key_node_pairs(shard) for shard in passages.plan_key_shards(10**9)]
    assert sorted(pair for shard in shards for pair in shard) == sorted(all_pairs)
    assert sum(len(dict(shard)) for shard in shards) == len(dict(all_pairs))
    assert max(map(len, shards)) < len(all_pairs) / 7


def test_line_dedup_cleans_up_shuffle_files_after_each_shard(spark, monkeypatch):
    monkeypatch.setattr(passages, "_LINES_PER_WAVE", 150)
    monkeypatch.setattr(meetings, "_NODE_BITS", 5)
    monkeypatch.setattr(meetings, "_NODES_PER_BLOCK", 150)
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    leftover_files = []
    original_stored = meetings.stored

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def store_and_track_shuffle_files(df, purpose, **options):
        files_before = list_shuffle_files()
        stored_df = original_stored(df, purpose, **options)
        if purpose == "meetings":
            deadline = time.monotonic() + 5
            while list_shuffle_files() - files_before and time.monotonic() < deadline:
                time.sleep(0.05)
            leftover_files.append(list_shuffle_files() - files_before)
        return stored_df

    monkeypatch.setattr(meetings, "stored", store_and_track_shuffle_files)
    # Synthetic lines of varying length, each paired with a deliberately corrupted, truncated copy.
    lines = [make_text(12 + i // 2, f"line {i}", "bb") for i in range(200)]
    corrupted = [
        mistyped(line[: len(line) * 93 // 100], len(line) // 20, seed)
        for seed, line in enumerate(lines)
    ]
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    deduped_df = remove_duplicate_lines(documents(spark, enumerate(lines + corrupted)))
    assert sorted_tuples(deduped_df, "doc_id", "text") == list(
        enumerate(lines + [""] * len(corrupted))
    )
    assert leftover_files == [set()] * 4
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )


def test_trigrams_are_hashed_once_across_shards(spark, monkeypatch):
    monkeypatch.setattr(passages, "_LINES_PER_WAVE", 30)
    hashed_chars = spark.sparkContext.accumulator(0)
    original_runs = passages._runs

    def runs_spy(points, starts, sizes, width, zones):
        hashed_chars.add(int(sizes.sum()) if width == 3 else 0)
        return original_runs(points, starts, sizes, width, zones)

    # Synthetic lines of varying length, each paired with a deliberately corrupted copy.
    lines = [make_text(9 + 5 * i, f"line {i}", "bb") for i in range(40)]
    lines += [mistyped(line, len(line) // 10, seed) for seed, line in enumerate(lines)]
    similarity = LineSimilarity()
    fingerprints = similarity.fingerprints(pa.array(lines))
    sketches = np.hstack(
        [arrays.to_matrix(fingerprints[name]) for name in ("sketch", "outline")]
    )
    rows = list(
        zip(
            range(len(lines)),
            fingerprints["size"].tolist(),
            sketches.tolist(),
            fingerprints["form"].to_pylist(),
        )
    )
    items_df = create_literal_df(
        spark, rows, "node bigint, size bigint, sketch array<bigint>, form string"
    )
    monkeypatch.setattr(passages, "_runs", runs_spy)
    buckets = defaultdict(list)
    for bucket, node in sorted_tuples(
        meetings.build_prefiltered_buckets(
            items_df, similarity.passage_keys, similarity, similarity.percent
        )
    ):
        buckets[bucket].append(node)
    assert all([i, 40 + i] in buckets.values() for i in range(40))
    # Each line belongs to one or two length classes.
    assert (
        fingerprints["size"].sum()
        <= hashed_chars.value
        <= 2 * fingerprints["size"].sum()
    )


def test_pruning_reduces_chance_collision_buckets_to_candidate_pairs_and_preserves_others(
    spark, monkeypatch
):
    monkeypatch.setattr(meetings, "_NODES_PER_BLOCK", 200)
    monkeypatch.setattr(meetings, "_LARGEST_THINNED", 150)
    # Synthetic data: unrelated lines, deliberately corrupted copies of five of them, and near duplicates of one line.
    lines = [make_text(30, f"own {i}", "bb") for i in range(95)]
    lines += [mistyped(line, 9, 0) for line in lines[:5]]
    lines += [replace_words(make_text(30, "crowd"), 1, i) for i in range(100)]
    similarity = LineSimilarity()
    fingerprints = similarity.fingerprints(pa.array(lines))
    sketches = np.hstack(
        [arrays.to_matrix(fingerprints[name]) for name in ("sketch", "outline")]
    )
    pairs = np.array(list(combinations(range(100), 2)))
    differences = np.bitwise_xor(*sketches[pairs.T]).view(np.uint64)
    candidates = pairs[
        similarity.screen(
            differences, fingerprints["size"][pairs.T], np.full(len(pairs), -1)
        )
        >= 0
    ].tolist()
    assert all([i, 95 + i] in candidates for i in range(5)) and len(candidates) < 50

    pruned_buckets = {3: (0, 1, 95), -1: range(100), -2: range(96), -3: range(100, 200)}
    retained_buckets = {-4: range(100, 200), -5: range(200), -6: (7, 150)}
    rows = [
        (bucket, node)
        for bucket, nodes in (pruned_buckets | retained_buckets).items()
        for node in nodes
    ]
    members_df = create_literal_df(spark, rows, "bucket bigint, node bigint")
    rows = list(
        zip(range(len(lines)), fingerprints["size"].tolist(), sketches.tolist())
    )
    items_df = create_literal_df(
        spark, rows, "node bigint, size bigint, sketch array<bigint>"
    )
    buckets = defaultdict(list)
    for bucket, node in sorted_tuples(
        meetings.prune_large_buckets(
            members_df, items_df, similarity, similarity.percent
        )
    ):
        buckets[bucket].append(node)
    assert (
        sorted(buckets.values())
        == sorted([*candidates, *map(list, retained_buckets.values())])
        and max(buckets) < 0
    )


@given(
    st.lists(
        st.tuples(*[st.text("ab é漢", max_size=size) for size in (60, 9, 9)]),
        min_size=1,
        max_size=5,
    )
)
def test_count_filters_never_overestimate_edit_distance(parts):
    left, right = (
        "x" + "".join(part[0] + part[side] for part in parts) for side in (1, 2)
    )
    distance, (code_points, offsets) = edit_distance(left, right), arrays.code_points(
        pa.array([left, right])
    )
    sizes = np.diff(offsets)
    differences = np.bitwise_xor(
        *passages.tallies(code_points, offsets[:-1], sizes)
    ).view(np.uint64)
    assert (
        passages.edit_distance_lower_bound(
            differences[:, None], *np.sort(sizes)[:, None]
        )
        <= distance
    )
    assert passages.passes_count_filter(
        pa.array([left, right]), pa.array([right, left]), np.full(2, distance)
    ).all()


def test_dissimilar_lines_are_rejected_without_computing_full_edit_distance(
    monkeypatch,
):
    lines = [make_text(200, i, "bb")[:1000] for i in range(41)]
    calls = []
    assert (
        150
        < edit_distance(lines[0], lines[1], 150)
        < edit_distance(lines[0], lines[1]) / 2
    )
    monkeypatch.setattr(
        fuzzy_lines,
        "within_edits",
        lambda *args: calls.append(args) or within_edits(*args),
    )
    assert (
        LineSimilarity().confirm(pa.array(lines[:-1]), pa.array(lines[1:]))
        == [False] * 40
        and len(calls) < 5
    )


@pytest.mark.parametrize("size", [20, 300, 1200])
def test_borderline_pairs_use_exact_batched_alignment(monkeypatch, size):
    # Synthetic lines, each paired with a deliberately corrupted, shifted copy near the threshold.
    lines = [make_text(400, i, "bb").replace(" ", "漢")[:size] for i in range(300)]
    calls = []
    corrupted = [
        mistyped(line, size * (13 + seed % 12) // 100, seed)[seed % 3 :]
        for seed, line in enumerate(lines)
    ]
    normalized_pairs = zip(
        *(LineSimilarity().normal_forms(pa.array(side)) for side in (lines, corrupted))
    )
    expected = [
        100 * edit_distance(left, right) <= 15 * max(len(left), len(right))
        for left, right in normalized_pairs
    ]
    assert len(set(expected)) == 2
    monkeypatch.setattr(
        "fundloom.llm.edit_distance.edit_distance",
        lambda *args: calls.append(args) or edit_distance(*args),
    )
    assert (
        LineSimilarity().confirm(pa.array(lines), pa.array(corrupted)) == expected
        and not calls
    )


def test_line_dedup_detects_repetitive_and_very_short_lines_with_typos(spark):
    # Synthetic lines, each paired with a deliberately corrupted copy.
    lines = [
        "ka " * 300 + "ku",
        "strolz",
        "mihanaku",
        "eau gne ier",
        "olz ewck strng org pf",
    ]
    corrupted = [
        mistyped(lines[0], 110, 0),
        "strxolz",
        "mihxnaku",
        "eau ge ier",
        "olz ewxk strg org xf",
    ]
    deduped_df = remove_duplicate_lines(
        documents(spark, [(1, "\n".join(lines)), (2, "\n".join(corrupted))])
    )
    assert sorted_tuples(deduped_df, "doc_id", "text") == [
        (1, "\n".join(lines)),
        (2, ""),
    ]


def test_line_dedup_handles_edge_cases(spark, capsys):
    long_text = make_text(60_000, "long")
    cases = [
        (
            (1, "Posted 12 May, 2020!\n\n---\nown\nOWN\r"),
            ("Posted 12 May, 2020!\n\n---\nown", 5, 1),
        ),
        ((2, "---\n  posted 3 may 1999\n\nlast\n"), ("---\n\nlast\n", 5, 1)),
        ((3, None), (None, 0, 0)),
        ((4, ""), ("", 1, 0)),
        ((5, "own"), ("", 1, 1)),
        ((5, "same id\nown"), ("same id", 2, 1)),
        ((6, "twin\nown"), ("twin", 2, 1)),
        ((6, "twin\nown"), ("twin", 2, 1)),
        ((None, "own\nown"), ("own\nown", 2, 0)),
        ((7, long_text), (long_text, 1, 0)),
        ((8, replace_words(long_text, 2, 1) + "\n漢字 😀"), ("漢字 😀", 2, 1)),
        ((9, "\n".join(["again"] * 100_000)), ("again", 100_000, 99_999)),
    ]
    deduped_df = remove_duplicate_lines(
        with_conflicting_columns(documents(spark, [row for row, _ in cases]))
    )
    actual = sorted_tuples(
        deduped_df, "doc_id", "text", "n_lines", "n_removed", "version"
    )
    assert Counter(actual) == Counter(
        (doc_id, *expected, "extra") for (doc_id, _), expected in cases
    )
    assert remove_duplicate_lines(documents(spark, [])).isEmpty()
    for downstream_df in (deduped_df.filter("text != ''"), deduped_df.select("text")):
        downstream_df.explain()
        assert capsys.readouterr().out.count("split(") <= 1


def test_vector_duplicates_match_brute_force_when_clusters_exceed_window(
    spark, small_tiles
):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((120, 24))
    clusters = [
        centre + spread * rng.standard_normal((90, 24))
        for centre, spread in zip(centres, (0.02, 0.14, 0.3))
    ]
    neighbours = centres[3:60] + 0.38 * rng.standard_normal((57, 24))
    vectors = np.vstack(
        [centres, neighbours, *clusters, centres[:10], 3 * centres[:5]]
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    vec_ids = rng.permutation(len(vectors))

    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = reference_components(vec_ids, vec_ids[np.argwhere(adjacency)])
    expected = sorted(
        (vec_id, row.sum() - 1, components[vec_id], components[vec_id] == vec_id)
        for vec_id, row in zip(vec_ids, adjacency)
    )
    embeddings_df = create_literal_df(
        spark,
        list(zip(vec_ids.tolist(), vectors.tolist(), labels.tolist())),
        VECTOR_SCHEMA,
    )
    assert (
        sorted_tuples(
            find_near_duplicate_vectors(embeddings_df, CosineSearch(window=64))
        )
        == expected
    )


def test_vector_dedup_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    rows += [(None, [1.0, 2.0], 1)]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e38, 2e38], 1),
        (32, [1e-40, 2e-40], 1),
    ]
    embeddings_df = with_conflicting_columns(
        create_literal_df(spark, rows + duplicates, VECTOR_SCHEMA)
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (vec_id, 3, 30, vec_id == 30) for vec_id, *_ in duplicates
    ]
    assert Counter(
        sorted_tuples(find_near_duplicate_vectors(embeddings_df))
    ) == Counter(expected)
    assert find_near_duplicate_vectors(embeddings_df.limit(0)).isEmpty()


def test_exact_duplicates_match_duckdb_on_sample_data(spark, sample):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        expected = conn.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, sample).toArrow(), expected)
