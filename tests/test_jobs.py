"""Every job on one small folder of made-up tables, with the rows worked out by hand.

The tables are the hand-worked case plus a domain whose masters disagree and some rows with faults.
"""

import random

import pytest

from concordia.operators import audit
from concordia.plans import jobs
from concordia.session import fresh_location
from tests import conftest as case
from tests.conftest import company, contact, make_inputs, rows

EXTRA_COMPANIES = [
    company(20, "h", "US", "whitelist", "H-1", 5, logo="h1.png"), company(21, "h", "US", "whitelist", "H-2", 6, logo="h1.png"),
    company(22, "h", "DE", "active", "H-DE", 7),
    company(30, None, "DE", "active", "No domain"), (31, " ", "DE", "active", "Blank", None, None, None, None, None, 1, None),
    company(32, "i", None, "active", "No country"), company(33, "i", "DE", "Active", "Odd status"), company(34, "A", "FR", "inactive", "Upper case"),
]
EXTRA_HV = [contact(109, "zz", "DE", None, "mgr", "0", "0")] * 2 + [contact(110, "zz", "US", None, "vp", "1", "0"), contact(111, "I", "US", None, None, "0", "0")]


@pytest.fixture(scope="module")
def folder(spark):
    inputs = make_inputs(
        spark, case.GOLDEN_COMPANIES + EXTRA_COMPANIES, case.GOLDEN_HV + EXTRA_HV, case.GOLDEN_MV + [(206, 90, "mgr", "siq"), (207, 90, "mgr", "siq")],
        case.GOLDEN_NAICS + [(91, "1"), (92, "2"), (92, "3")], case.GOLDEN_RELATIONS + [(93, "p.example", "parent", "US"), (8, "p.example", "affiliate", "DE")],
    )
    place = fresh_location(spark, "case")
    for name, df in inputs.as_dict().items():
        if name == "mv_positions":
            df = df.selectExpr("*", "cast(null as timestamp) as updated_at")
        df.write.parquet(f"{place}/{name}.parquet")
    return place


EXPECTED = {
    "add_column_null": [
        (1, "a.example", "US", "whitelist", "A-US", 100, "12.5", "a.png", None, None, 1, None, "Rule - 1", None),
        (1, "a.example", "US", "whitelist", "A-US", 100, "12.5", "a.png", None, None, 2, None, "Rule - 1", None),
        (15, "g.example", "US", "whitelist", "G-1", 10, None, None, None, None, 1, None, "Rule - 1", None),
        (16, "g.example", "US", "whitelist", "G-2", 10, None, None, None, None, 1, None, "Rule - 1", None),
        (20, "h.example", "US", "whitelist", "H-1", 5, None, "h1.png", None, None, 1, None, "Rule - 1", None),
        (21, "h.example", "US", "whitelist", "H-2", 6, None, "h1.png", None, None, 1, None, "Rule - 1", None),
        (6, "b.example", "US", "active", "B-US", 0, "0.5", "STATIC/b.png", None, None, 1, None, "Rule - 2", None),
        (9, "c.example", "GB", "whitelist", "C-GB", 60, "1.2345678", "c9.png", None, None, 1, None, "Rule - 3", None),
    ],
    "approx_contact_lookup": [
        (1, 1, 0),
        (10, 0, 0),
        (15, 0, 0),
        (16, 0, 0),
        (17, 0, 0),
        (2, 2, 1),
        (20, 0, 0),
        (21, 0, 0),
        (22, 0, 0),
        (3, 0, 0),
        (5, 1, 0),
        (6, 0, 0),
        (7, 0, 0),
        (8, 1, 2),
        (9, 1, 1),
    ],
    "company_key_quarantine": [
        (30, 1, "null_domain"),
        (31, 1, "blank_domain"),
        (32, 1, "null_country"),
        (33, 1, "unknown_status"),
    ],
    "conflicting_corrections": [
        ("employee_count", 22, "h.example", "DE", 2, 2),
    ],
    "contact_count_quantiles": [
        ("hvc", 0.5, 0),
        ("hvc", 0.9, 1),
        ("hvc", 0.99, 2),
        ("mvc", 0.5, 0),
        ("mvc", 0.9, 1),
        ("mvc", 0.99, 2),
    ],
    "contact_latest_state": [
        (101, "a.example", "DE", "GB", "mgr", "0", "0", None),
        (102, "a.example", None, "DE", "staff", "0", "0", None),
        (103, "a.example", None, None, "vp", "0", "0", None),
        (104, "a.example", "DE", None, "dir", "1", "0", None),
        (105, "a.example", "", "DE", "dir", "0", "0", None),
        (106, "c.example", "DE", None, "mgr", "0", "0", None),
        (107, "c.example", "GB", None, "vp", "0", "0", None),
        (108, "c.example", "DE", None, "chf", "0", "1", None),
        (109, "zz.example", "DE", None, "mgr", "0", "0", None),
        (110, "zz.example", "US", None, "vp", "1", "0", None),
        (111, "I.example", "US", None, None, "0", "0", None),
    ],
    "corrections_by_country": [
        ("employee_count", "DE", 6, 4),
        ("employee_count", "FR", 1, 1),
        ("logo", "DE", 3, 3),
        ("logo", "FR", 1, 1),
        ("naics", "DE", 1, 1),
        ("naics", "FR", 1, 1),
        ("naics", "GB", 1, 1),
        ("revenue", "DE", 2, 2),
        ("revenue", "FR", 1, 1),
        ("revenue", "GB", 1, 1),
    ],
    "domain_consistency_summary": [
        ("a.example", 4, 3, 1, "Rule - 1", 1, 1, 1, 1),
        ("b.example", 2, 2, 1, "Rule - 2", 0, 1, 0, 0),
        ("c.example", 3, 3, 1, "Rule - 3", 2, 2, 2, 2),
        ("g.example", 3, 2, 2, "Rule - 1", 1, 0, 0, 0),
        ("h.example", 3, 2, 2, "Rule - 1", 1, 0, 1, 0),
    ],
    "domain_text_variants": [
        ("a.example", "A.example", 1, 0),
        ("a.example", "a.example", 6, 5),
        ("i.example", "I.example", 0, 1),
        ("i.example", "i.example", 2, 0),
    ],
    "mv_contact_counts_stream": [
        (2, 1),
        (8, 2),
        (9, 1),
    ],
    "hv_contact_counts_stream": [
        (1, 1),
        (2, 2),
        (5, 1),
        (8, 1),
        (9, 1),
    ],
    "corporate_family_groups_by_label": [
        ("a.example", "a.example", 2), ("p.example", "a.example", 2), ("c.example", "c.example", 2), ("q.example", "c.example", 2),
    ],
    "orphan_references": [
        ("company_naics", 3, 2),
        ("company_relations", 1, 1),
        ("mv_positions", 2, 1),
    ],
    "relationship_gap_summary": [
        ("a.example", "GB", 1, 1),
        ("c.example", "DE", 0, 2),
    ],
    "sibling_correction_matrix": [
        (10, "c.example", "FR", True, True, True, True, 1),
        (17, "g.example", "DE", True, False, False, False, 2),
        (2, "a.example", "DE", True, False, True, False, 1),
        (22, "h.example", "DE", True, False, True, False, 2),
        (3, "a.example", "GB", False, True, False, True, 1),
        (7, "b.example", "DE", False, True, False, False, 1),
        (8, "c.example", "DE", True, True, True, True, 1),
    ],
    "sibling_pair_fanout": [
        ("a.example", 2, 1, 2),
        ("b.example", 1, 1, 1),
        ("c.example", 2, 1, 2),
        ("g.example", 2, 2, 1),
        ("h.example", 2, 2, 1),
    ],
    "stored_qa_redelivery": [
        ("a.example", "DE", "A-DE", "active", 100),
        ("c.example", "DE", "C-DE", "whitelist", 60),
        ("c.example", "FR", "C-FR", "active", 60),
        ("g.example", "DE", "G-DE", "active", 10),
        ("g.example", "DE", "G-DE", "active", 10),
        ("h.example", "DE", "H-DE", "active", 5),
        ("h.example", "DE", "H-DE", "active", 6),
    ],
    "table_replace": [
        ("a.example", "DE", "A-DE", "active", "a.png"),
        ("c.example", "DE", "C-DE", "whitelist", "c9.png"),
        ("c.example", "FR", "C-FR", "active", "c9.png"),
        ("h.example", "DE", "H-DE", "active", "h1.png"),
    ],
    "unmatched_contact_domains": [
        ("I.example", 1, 1),
        ("zz.example", 3, 2),
    ],
    "harmonized_companies_build": [
        (1, "a.example", "US", "whitelist", "A-US", 100, 12500000, "a.png", "5112|5415", None, None, 1, None),
        (1, "a.example", "US", "whitelist", "A-US", 100, 12500000, "a.png", "5112|5415", None, None, 2, None),
        (10, "c.example", "FR", "active", "C-FR", 60, 1234568, "c9.png", "|3341", None, None, 1, None),
        (11, "d.example", "US", "active", "D-US", 1, None, None, "", None, None, 1, None),
        (12, "d.example", "DE", "whitelist", "D-DE", 2, None, None, "", None, None, 1, None),
        (13, "e.example", "US", "active", "E-US", 3, None, None, "", None, None, 1, None),
        (14, "f.example", "DE", "active", "F-DE", 4, None, None, "", None, None, 1, None),
        (15, "g.example", "US", "whitelist", "G-1", 10, None, None, "", None, None, 1, None),
        (16, "g.example", "US", "whitelist", "G-2", 10, None, None, "", None, None, 1, None),
        (17, "g.example", "DE", "active", "G-DE", 10, None, None, "", None, None, 1, None),
        (2, "a.example", "DE", "active", "A-DE", 100, 12500000, "a.png", "5112|5415", None, None, 1, None),
        (20, "h.example", "US", "whitelist", "H-1", 5, None, "h1.png", "", None, None, 1, None),
        (21, "h.example", "US", "whitelist", "H-2", 6, None, "h1.png", "", None, None, 1, None),
        (22, "h.example", "DE", "active", "H-DE", 7, None, "h1.png", "", None, None, 1, None),
        (3, "a.example", "GB", "whitelist", "A-GB", 100, 12500000, "a.png", "5112|5415", None, None, 1, None),
        (30, None, "DE", "active", "No domain", None, None, None, "", None, None, 1, None),
        (31, " ", "DE", "active", "Blank", None, None, None, "", None, None, 1, None),
        (32, "i.example", None, "active", "No country", None, None, None, "", None, None, 1, None),
        (33, "i.example", "DE", "Active", "Odd status", None, None, None, "", None, None, 1, None),
        (34, "A.example", "FR", "inactive", "Upper case", None, None, None, "", None, None, 1, None),
        (4, "a.example", "FR", "inactive", "A-FR", 7, 1000000, "x.png", "", None, None, 1, None),
        (5, "a.example", "US", "active", "A-US2", 9, 2000000, "y.png", "", None, None, 1, None),
        (6, "b.example", "US", "active", "B-US", 0, 500000, "STATIC/b.png", "", None, None, 1, None),
        (7, "b.example", "DE", "active", "B-DE", 20, 500000, None, "4411", None, None, 1, None),
        (8, "c.example", "DE", "whitelist", "C-DE", 60, 1234568, "c9.png", "|3341", None, None, 1, None),
        (9, "c.example", "GB", "whitelist", "C-GB", 60, 1234568, "c9.png", "3341", None, None, 1, None),
    ],
    "naics_delivery_drop_blank": [
        ("a.example", "GB", "A-GB", "whitelist", "5112|5415"),
        ("c.example", "FR", "C-FR", "active", "3341"),
    ],
    "naics_backfill_merge": [
        (1, "a.example", "US", "whitelist", "A-US", 100, "12.5", "a.png", None, None, 1, None, "Rule - 1", "5112|5415"),
        (1, "a.example", "US", "whitelist", "A-US", 100, "12.5", "a.png", None, None, 2, None, "Rule - 1", "5112|5415"),
        (15, "g.example", "US", "whitelist", "G-1", 10, None, None, None, None, 1, None, "Rule - 1", None),
        (16, "g.example", "US", "whitelist", "G-2", 10, None, None, None, None, 1, None, "Rule - 1", None),
        (20, "h.example", "US", "whitelist", "H-1", 5, None, "h1.png", None, None, 1, None, "Rule - 1", None),
        (21, "h.example", "US", "whitelist", "H-2", 6, None, "h1.png", None, None, 1, None, "Rule - 1", None),
        (6, "b.example", "US", "active", "B-US", 0, "0.5", "STATIC/b.png", None, None, 1, None, "Rule - 2", None),
        (9, "c.example", "GB", "whitelist", "C-GB", 60, "1.2345678", "c9.png", None, None, 1, None, "Rule - 3", "|3341"),
    ],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_returns_the_expected_rows(spark, folder, name):
    assert rows(getattr(jobs, name)(spark, folder)) == sorted(EXPECTED[name], key=lambda t: tuple((x is None, str(x)) for x in t))


def test_sample_of_all_domains_is_the_whole_file(spark, folder):
    got = jobs.qa_spot_check_sample(spark, folder, fraction=1.0)
    assert rows(got, "company_id", "old_employee_count", "new_employee_count") == [
        (10, None, 60), (17, 5, 10), (17, 5, 10), (2, 40, 100), (22, 7, 5), (22, 7, 6), (8, 30, 60),
    ]


def test_changes_between_quarters(spark, folder):
    """Without change times every row is in both quarters; a master that is new this quarter changes its siblings' rows."""
    changes = jobs.quarterly_delivery_changes(spark, folder)
    assert rows(changes.groupBy("attribute", "change").count()) == [
        ("employee_count", "repeated", 6), ("logo", "repeated", 4), ("naics", "repeated", 3), ("revenue", "repeated", 4),
    ]
    columns = "domain string, countryCode string, name string, status string, employee_count long"
    quarter = lambda *r: {"employee_count": spark.createDataFrame(r, columns)}
    now = quarter(("a", "DE", None, "active", 5), ("a", "DE", None, "active", 5), ("a", "FR", "x", "active", 5))
    before = quarter(("a", "DE", None, "active", 5), ("a", "FR", "x", "active", 6))
    assert rows(audit.delivery_changes(now, before), "countryCode", "value", "change") == [
        ("DE", "5", "repeated"), ("FR", "5", "new"), ("FR", "6", "withdrawn"),
    ]


def made_up_companies():
    draw = random.Random(11)
    for n in range(400):
        country = draw.choice(["US", "DE", "FR", "GB", "", None])
        status = draw.choice(["whitelist", "active", "active", "deleted"])
        yield company(draw.randint(1, 60), draw.choice("pqrstu"), country, status, f"N{n % 3}", draw.choice([None, 0, 1, 1, 1, 2]), draw.choice(["1", "1.0", "2", "x"]), draw.choice(["a", "b", "static", ""]))
