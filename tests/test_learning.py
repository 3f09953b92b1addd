"""Check that trained models beat their baselines on held-out domains without label leakage."""

import hashlib
import itertools
import random
from collections import Counter
from pathlib import Path
from statistics import mean

import pytest
from pyspark.ml import PipelineModel

from firmscope.learning import answer_risk, discovery, site_models
from firmscope.learning.training import roc_auc
from firmscope.plans.lists_sql import LATEST_RECORDS
from firmscope.plans.quality_sql import latest_labels
from firmscope.plans.sites_sql import DOMAIN_TEXTS
from firmscope.record import CHOICES
from firmscope.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    fetched,
    make_table_df,
    listed,
    records,
    make_df,
    collect_tuples,
)

HELD_OUT_SQL = "md5(domain)[1] IN ('0', '1', '2', '3') AS held_out"


def split(scored_df, data_dir, field) -> tuple[list[dict], list[dict]]:
    """Validate the domains, labels and split against SQL, then return the labelled training and held-out rows."""
    sql = f"SELECT domain, label, {HELD_OUT_SQL} FROM ({DOMAIN_TEXTS}) LEFT JOIN ({latest_labels(field)}) USING (domain)"
    assert_matches_sql(scored_df.select("domain", "label", "held_out"), data_dir, sql)
    labelled = [row for row in records(scored_df) if row["label"] is not None]
    return [row for row in labelled if not row["held_out"]], [
        row for row in labelled if row["held_out"]
    ]


def accuracy_gain_over_majority_baseline(training, held_out) -> float:
    [(majority_label, _)] = Counter(row["label"] for row in training).most_common(1)
    return mean(
        (row["label"] == row["predicted"]) - (row["label"] == majority_label)
        for row in held_out
    )


def pairwise_auc(positives: list[float], negatives: list[float]) -> float:
    return mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def is_held_out(domain: str) -> bool:
    return hashlib.md5(domain.encode()).hexdigest() < "4"


def make_review(domain: str, **labels) -> dict:
    return {"review_id": 1, "domain": domain, "reviewed_at": at()} | labels


def test_category_model_beats_majority_baseline(spark, sample_dir):
    training, held_out = split(
        site_models.learn_category(spark, sample_dir), sample_dir, "category"
    )
    assert accuracy_gain_over_majority_baseline(training, held_out) >= 0.25
    assert all(0 <= row["score"] <= 1 for row in held_out)


def test_website_rating_model_beats_majority_baseline(spark, sample_dir):
    scored_df = site_models.learn_website_rating(spark, sample_dir)
    assert (
        accuracy_gain_over_majority_baseline(*split(scored_df, sample_dir, "website"))
        >= 0.1
    )
    assert {row["predicted"] for row in records(scored_df)} == {
        "no_info",
        "little_info",
        "much_info",
    }


def test_company_size_model_beats_constant_baseline(spark, sample_dir):
    _, held_out = split(
        site_models.learn_company_size(spark, sample_dir), sample_dir, "company_size"
    )
    rank = CHOICES["company_size"].index
    baseline_mae = min(
        mean(abs(rank(row["label"]) - constant) for row in held_out)
        for constant in range(8)
    )
    assert (
        mean(abs(rank(row["label"]) - rank(row["predicted"])) for row in held_out)
        <= 0.9 * baseline_mae
    )


def test_mail_provider_model_meets_auc_threshold(spark, sample_dir):
    _, held_out = split(
        site_models.learn_mail_provider(spark, sample_dir), sample_dir, "email_provider"
    )
    scores = [
        [row["score"] for row in held_out if row["label"] == label]
        for label in ("Yes", "No")
    ]
    assert pairwise_auc(*scores) >= 0.8


def test_answer_risk_model_meets_auc_threshold(spark, sample_dir, tmp_path):
    input_dfs = read_table(spark, sample_dir, "domain_list"), read_table(
        spark, sample_dir, "domain_reviews"
    )
    result = answer_risk.train_answer_risk(*input_dfs, f"{tmp_path}/model")
    sql = f"""
        SELECT domain, row_id, category <> label AS wrong, {HELD_OUT_SQL}
        FROM ({LATEST_RECORDS}) LEFT JOIN ({latest_labels("category")}) USING (domain)"""
    assert_matches_sql(result.scored.drop("risk"), sample_dir, sql)
    held_out = records(result.scored.filter("held_out"))
    auc = pairwise_auc(
        *[
            [row["risk"] for row in held_out if row["wrong"] is is_wrong]
            for is_wrong in (True, False)
        ]
    )
    assert auc >= 0.65
    assert result.quality == pytest.approx(auc)


def test_held_out_labels_do_not_leak_and_saved_model_scores_new_sites(spark, tmp_path):
    pages = {
        f"d{n}.test": ["", "we mend bones", "we ship parcels"][n % 3] for n in range(60)
    }
    fetch_log_df = make_table_df(
        spark,
        "fetch_log",
        [fetched(n, domain=d, body=pages[d]) for n, d in enumerate(pages)],
    )
    labels = {
        domain: "Healthcare" if "bones" in page else "Other"
        for domain, page in pages.items()
    }
    corrupted_labels = {
        domain: "Spoilt" if is_held_out(domain) else label
        for domain, label in labels.items()
    }

    runs = []
    for name, run_labels in (("true", labels), ("spoilt", corrupted_labels)):
        reviews_df = make_table_df(
            spark,
            "domain_reviews",
            [make_review(d, category=label) for d, label in run_labels.items()],
        )
        runs.append(
            site_models.train_category(fetch_log_df, reviews_df, f"{tmp_path}/{name}")
        )
    assert collect_tuples(runs[0].scored.drop("label")) == collect_tuples(
        runs[1].scored.drop("label")
    )
    assert [run.quality for run in runs] == [1, 0]

    site_df = make_df(
        spark, [("new.test", "We mend BONES")], "domain string, site_text string"
    )
    scored_df = PipelineModel.load(f"{tmp_path}/true").transform(
        site_models.with_terms(site_df, "category")
    )
    assert collect_tuples(scored_df, "predicted") == [("Healthcare",)]


def test_models_handle_single_labelled_domain_with_empty_page(spark, tables):
    domain = next(
        name for name in map("d{}.test".format, range(9)) if not is_held_out(name)
    )
    labels = {
        "category": "Other",
        "company_size": "500+",
        "email_provider": "Yes",
        "website": "unreachable",
    }
    data_dir = tables(
        domain_list=[listed(1, domain, "Other")],
        fetch_log=[fetched(1, domain=domain, body=None)],
        domain_reviews=[make_review(domain, **labels)],
    )
    assert collect_tuples(
        site_models.learn_category(spark, data_dir), "predicted", "score"
    ) == [("Other", 1)]
    assert collect_tuples(
        site_models.learn_company_size(spark, data_dir), "predicted"
    ) == [("500+",)]
    assert collect_tuples(
        site_models.learn_website_rating(spark, data_dir), "predicted"
    ) == [(None,)]
    assert collect_tuples(
        site_models.learn_mail_provider(spark, data_dir), "score"
    ) == [(None,)]
    assert collect_tuples(
        answer_risk.learn_answer_risk(spark, data_dir), "wrong", "risk"
    ) == [(False, None)]
    assert collect_tuples(
        discovery.discover_other_industries(spark, data_dir), "n_domains"
    ) == [(1,)]


@pytest.mark.parametrize(
    ("job", "field"),
    [
        (site_models.learn_category, "category"),
        (site_models.learn_company_size, "company_size"),
        (site_models.learn_mail_provider, "email_provider"),
    ],
)
def test_scores_all_edge_case_sites(spark, tables, job, field):
    rows_by_table = generate_edge_case_tables(seed=6)
    rows_by_table["fetch_log"].append(
        fetched(9999, fetch_id=-999, domain="", body=f"about {'9' * 900} people")
    )
    data_dir = tables(**rows_by_table)
    scored_df = job(spark, data_dir)
    split(scored_df, data_dir, field)
    assert all(None not in row for row in collect_tuples(scored_df.drop("label")))


def test_discovery_recovers_synthetic_industry_clusters(spark, tables):
    rng = random.Random(16)
    industry_keywords = {
        "bakery": "bread oven flour cakes rolls",
        "boat tours": "river cruise deck captain harbour",
        "farming": "barn harvest cattle tractor fields",
        "grooming": "dogs cats claws fur leash",
    }
    rows = [listed(-1, "clinic.test", "Healthcare")]
    fetches = [fetched(-1, domain="clinic.test")]
    for n in range(120):
        industry = list(industry_keywords)[n % 4]
        text = " ".join(
            ["welcome to our team", *rng.sample(industry_keywords[industry].split(), 4)]
        )
        rows.append(
            listed(
                n,
                f"{n}.test",
                "Other",
                other_industry_category=industry.title() if n < 40 else None,
            )
        )
        fetches.append(fetched(n, domain=f"{n}.test", body=text))
    rows.append(listed(-2, "blank.test", "Other"))
    fetches.append(fetched(-2, domain="blank.test", body=None))

    clusters_df = discovery.discover_other_industries(
        spark, tables(domain_list=rows, fetch_log=fetches), 4
    )
    empty_text_cluster, *clusters = records(clusters_df.orderBy("group_no"))
    assert (empty_text_cluster["group_no"], empty_text_cluster["n_domains"]) == (0, 1)
    assert {
        cluster["proposed_industry"]: cluster["n_domains"] for cluster in clusters
    } == dict.fromkeys(industry_keywords, 30)
    for cluster in clusters:
        assert set(cluster["top_words"][:5]) == set(
            industry_keywords[cluster["proposed_industry"]].split()
        )


def test_discovery_proposes_each_real_industry_once(spark, sample_dir):
    clusters = records(
        discovery.discover_other_industries(
            spark, str(Path(sample_dir).with_name("sf0.1"))
        )
    )
    named_clusters = [cluster for cluster in clusters if cluster["proposed_industry"]]
    proposals = [cluster["proposed_industry"] for cluster in named_clusters]
    assert {cluster["kind"] for cluster in clusters} == {
        "placeholder",
        "unclear",
        "industry",
    }
    assert len(proposals) >= 12 and not {"reserved name", "name on offer"} & set(
        proposals
    )
    assert not any(
        left in right for left, right in itertools.permutations(proposals, 2)
    )
    assert all(
        cluster["kind"] == "industry" and "".join(cluster["top_words"]).isascii()
        for cluster in named_clusters
    )


def test_learns_rare_term_in_large_vocabulary(spark, tmp_path):
    rng = random.Random(17)
    filler = [
        "".join(letters) for letters in itertools.product("abcdefghijklmn", repeat=4)
    ]
    filler = [word for _ in range(4) for word in rng.sample(filler, len(filler))]
    domains = [
        name for name in map("d{}.test".format, range(900)) if not is_held_out(name)
    ]
    pages = {
        domain: " ".join(words)
        for domain, words in zip(domains[3:], itertools.batched(filler, 400))
    }
    pages |= dict.fromkeys([*domains[:3], "a"], "zymurgy") | dict.fromkeys(
        [*domains[-3:], "b"], "welcome"
    )
    reviews = [
        make_review(domain, email_provider="Yes" if domain in domains[:3] else "No")
        for domain in domains
    ]
    fetch_log_df = make_table_df(
        spark,
        "fetch_log",
        [fetched(n, domain=d, body=pages[d]) for n, d in enumerate(pages)],
    )
    result = site_models.train_mail_provider(
        fetch_log_df,
        make_table_df(spark, "domain_reviews", reviews),
        f"{tmp_path}/model",
    )
    # The two unlabelled sites each contain a different single term, rarer than all 38,416 filler terms.
    (_, score_with_term), (_, score_without_term) = collect_tuples(
        result.scored.filter("label IS NULL"), "domain", "score"
    )
    assert score_with_term > 1.2 * score_without_term


def test_roc_auc_is_exact_for_ties_and_near_ties(spark):
    scores = [
        (True, 0.5 + 1e-12),
        (False, 0.5),
        (True, 0.5),
        (False, 0.9),
        (None, 0.1),
        (True, None),
    ]
    scored_df = spark.createDataFrame(scores, "positive boolean, score double")
    assert roc_auc(scored_df, scored_df.positive, scored_df.score) == 1.5 / 4
