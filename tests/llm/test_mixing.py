"""Tests for domain posteriors and for sampling rates that meet per-domain token targets in expectation."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.building import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.plan_text import get_query_plan
from tillwatch.llm import queries, recipe
from tillwatch.llm.domains import train_domain_model
from tillwatch.llm.mixing import fit_mixture

TOPICS = {
    "web": "click share like post",
    "code": "def class return import",
    "law": "court shall hereby act",
}
DOMAINS = ["web"] * 4 + ["code", "law"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(19)

    def generate_domain_text(*domains):
        words = " ".join(["the of and", *map(TOPICS.get, domains)]).split()
        return " ".join(rng.choices(words, k=rng.randint(10, 60)))

    single_domain_rows = [
        (n, f"{generate_domain_text(DOMAINS[n % 6])} page{n}") for n in range(900)
    ]
    mixed_domain_rows = [
        (1000 + n, generate_domain_text("code", "law")) for n in range(30)
    ]
    return [*single_domain_rows, *mixed_domain_rows, *EDGE_CASE_DOCUMENTS]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return create_documents_df(spark, rows)


@pytest.fixture(scope="module")
def model(spark, documents):
    labels = [
        *((n, DOMAINS[n % 6]) for n in range(600)),
        (0, "web"),
        (1, None),
        (None, "law"),
        (77777, "unseen"),
    ]
    return train_domain_model(
        documents,
        create_dataframe(spark, "doc_id long, domain string", labels),
        max_examples=500,
    )


def expected_tokens(rates, weight_col="rate"):
    return sum(
        row[weight_col] * row.n_rows * row.n_tokens * np.array(row.posteriors)
        for row in rates
    )


def test_memberships_classify_unlabelled_documents_and_count_edge_case_tokens(
    spark, model, rows
):
    memberships = model.memberships(
        create_documents_df(spark, [*rows, (5000, "court " * 300_000)])
    ).collect()
    by_id = {row.document.doc_id: row for row in memberships}
    assert model.domains == ("code", "law", "web")
    assert (
        np.mean(
            [
                model.domains[np.argmax(by_id[n].posteriors)] == DOMAINS[n % 6]
                for n in range(600, 900)
            ]
        )
        > 0.98
    )
    assert any(0.05 < by_id[n].posteriors[0] < 0.95 for n in range(1000, 1030))
    assert all(sum(row.posteriors) == pytest.approx(1) for row in memberships)
    assert [by_id[n].n_tokens for n in (9001, 9003, 9005, 5000)] == [0, 0, 2, 300_000]
    assert sorted(
        (row.n_rows, row.n_tokens) for row in memberships if row.document.doc_id == 9006
    ) == [(1, 6), (2, 3)]


def test_largest_mixture_without_upsampling_exhausts_limiting_domain(documents, model):
    mixture = fit_mixture(
        documents, model, {"code": 2, "law": 1, "web": 1, "absent": 5}
    )
    rates = mixture.rates.collect()
    tokens = expected_tokens(rates)
    assert tokens / tokens.sum() == pytest.approx([0.5, 0.25, 0.25], abs=0.01)
    assert tokens == pytest.approx(list(mixture.expected_tokens.values()))
    assert all(0 <= row.rate <= 1 for row in rates)
    assert all(row.copies == 1 for row in rates if row.posteriors[0] > 0.999)


@pytest.mark.usefixtures("at_scale")
def test_upsamples_and_drops_domains_without_python_udfs(documents, model):
    mixture = fit_mixture(
        documents, model, {"code": 3, "law": 1}, total_tokens=20_000, max_rate=5
    )
    rates = mixture.rates.collect()
    assert expected_tokens(rates) == pytest.approx([15_000, 5000, 0], abs=40)
    assert expected_tokens(rates, "copies") == pytest.approx([15_000, 5000, 0], abs=700)
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rates)

    resampled = mixture.resample(documents)
    expected_counts = Counter()
    for row in rates:
        expected_counts[row.document.doc_id] += row.copies * row.n_rows
    assert (
        Counter(row.doc_id for row in resampled.collect() if row.copies == "clash")
        == expected_counts
    )
    assert resampled.dtypes == documents.dtypes
    assert not re.search(
        "Python|Pandas|Arrow",
        get_query_plan(resampled) + get_query_plan(model.memberships(documents)),
    )


def test_keeps_all_documents_when_target_exceeds_available_tokens(documents, model):
    mixture = fit_mixture(
        documents, model, dict.fromkeys(TOPICS, 1), total_tokens=10**9
    )
    assert {row.copies for row in mixture.rates.collect()} == {1}


@pytest.mark.parametrize(
    "given", [[], EDGE_CASE_DOCUMENTS], ids=["no documents", "no labels"]
)
def test_keeps_all_documents_when_training_data_is_empty(spark, given):
    documents = create_documents_df(spark, given)
    labels = create_dataframe(
        spark, "doc_id long, quality int, toxic int", [(9004, None, 0), (9005, 1, None)]
    )
    assert_rows(
        recipe.fit_quality_mixture(documents, labels).resample(documents), documents
    )


def test_domain_mixture_approximates_production_weights_on_sample(
    spark, sample_dir, sample_documents
):
    rates = queries.domain_mixture(spark, sample_dir).collect()
    total_tokens = sum(row.rate * row.n_tokens for row in rates)
    assert len(rates) == len(sample_documents) and total_tokens > 0.6 * sum(
        row.n_tokens for row in rates
    )
    for domain, weight in recipe.DOMAIN_WEIGHTS.items():
        token_share = (
            sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rates)
            / total_tokens
        )
        assert token_share == pytest.approx(weight, abs=0.005)
