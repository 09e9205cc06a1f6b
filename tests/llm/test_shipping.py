"""Tests that task code can be unpickled on executors that do not have the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from crosswalk.llm import (
    bpe,
    cells,
    clustering,
    embeddings,
    lexical_search,
    lm_scoring,
    minhash,
    substrings,
    suffix_dedup,
    token_counts,
    urls,
)

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = (
    "import pickle, sys; sys.modules['crosswalk'] = None; pickle.load(sys.stdin.buffer)"
)


def test_task_code_is_pickled_by_value():
    task_code = [
        *(
            bpe.Codec,
            token_counts.count_batch,
            token_counts.COUNTERS_BY_EXTENSION,
            embeddings.quantised,
            embeddings._link_tile,
        ),
        *(embeddings._find_candidate_pairs, embeddings._verify_uncertain_pairs),
        *(
            lm_scoring.TextEncoder,
            lm_scoring.Model,
            lm_scoring._score_batches,
            minhash._compute_lsh_buckets,
            minhash.Similarity(),
        ),
        *(
            substrings._winnow,
            substrings._extend_seeds,
            substrings._hash_seed_windows,
            substrings._remove_repeats,
        ),
        *(
            suffix_dedup._compute_signatures,
            suffix_dedup._distribute_to_buckets,
            suffix_dedup._sort_buckets,
            suffix_dedup._cut,
        ),
        *(
            lexical_search.Scorer,
            lexical_search._build_term_count_array,
            lexical_search._search_partition,
        ),
        *(cells.CellCentroids, clustering.Codebook, urls.canonical),
    ]
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=cloudpickle.dumps(task_code),
        check=True,
    )
