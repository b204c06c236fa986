import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from concordia.sources.inputs import Inputs


def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1 is named by the environment; there is no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("concordia-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


COMPANY_SCHEMA = (
    "company_id bigint, primary_domain string, company_country string, company_status string, primary_name string, "
    "employee_count bigint, actual_revenue string, logo_url string, country_code string, digits string, "
    "location_id bigint, updated_at timestamp"
)
HV_SCHEMA = (
    "contactid bigint, domain string, primaryCountry string, personalCountry string, lvl string, "
    "isSuspended string, isDeleted string, updated_at timestamp"
)
MV_SCHEMA = "person_id bigint, company_id bigint, title_level string, person_source string"
NAICS_SCHEMA = "company_id bigint, naics string"
REL_SCHEMA = "company_id bigint, relationship_company_domain string, relationship string, relationship_country string"


def company(cid, domain, country, status, name, employees=None, revenue=None, logo=None, location=1):
    d = None if domain is None else f"{domain}.example"
    return (cid, d, country, status, name, employees, revenue, logo, None, None, location, None)


# A small hand-made harmonization case: domains a to g, each row chosen to exercise one rule.
GOLDEN_COMPANIES = [
    company(1, "a", "US", "whitelist", "A-US", 100, "12.5", "a.png", 1),
    company(1, "a", "US", "whitelist", "A-US", 100, "12.5", "a.png", 2),
    company(2, "a", "DE", "active", "A-DE", 40, "12.5", None),
    company(3, "a", "GB", "whitelist", "A-GB", 100, None, "a.png"),
    company(4, "a", "FR", "inactive", "A-FR", 7, "1", "x.png"),
    company(5, "a", "US", "active", "A-US2", 9, "2", "y.png"),
    company(6, "b", "US", "active", "B-US", 0, "0.5", "STATIC/b.png"),
    company(7, "b", "DE", "active", "B-DE", 20, "0", None),
    company(8, "c", "DE", "whitelist", "C-DE", 30, None, "c8.png"),
    company(9, "c", "GB", "whitelist", "C-GB", 60, "1.2345678", "c9.png"),
    company(10, "c", "FR", "active", "C-FR", None, "3", ""),
    company(11, "d", "US", "active", "D-US", 1),
    company(12, "d", "DE", "whitelist", "D-DE", 2),
    company(13, "e", "US", "active", "E-US", 3),
    company(14, "f", "DE", "active", "F-DE", 4),
    company(15, "g", "US", "whitelist", "G-1", 10),
    company(16, "g", "US", "whitelist", "G-2", 10),
    company(17, "g", "DE", "active", "G-DE", 5),
]


def contact(cid, domain, primary, personal, lvl, suspended, deleted):
    return (cid, f"{domain}.example", primary, personal, lvl, suspended, deleted, None)


GOLDEN_HV = [
    contact(101, "a", "DE", "GB", "mgr", "0", "0"),
    contact(102, "a", None, "DE", "staff", "0", "0"),
    contact(103, "a", None, None, "vp", "0", "0"),
    contact(104, "a", "DE", None, "dir", "1", "0"),
    contact(105, "a", "", "DE", "dir", "0", "0"),
    contact(106, "c", "DE", None, "mgr", "0", "0"),
    contact(107, "c", "GB", None, "vp", "0", "0"),
    contact(108, "c", "DE", None, "chf", "0", "1"),
]
GOLDEN_MV = [
    (201, 2, "staff", "siq"), (201, 2, "mgr", "siq"), (202, 2, "vp", "other"),
    (203, 8, "staff", "siq"), (204, 8, "staff", "siq"), (205, 9, "dir", "siq"),
]
GOLDEN_NAICS = [
    (1, "5415"), (1, "5112"), (1, "5112"), (2, "5112"), (2, "5415"), (2, ""), (3, "5112"), (7, "4411"),
    (8, "3341"), (9, ""), (9, "3341"),
]
GOLDEN_RELATIONS = [
    (1, "p.example", "parent", "US"), (2, "p.example", "parent", "DE"),
    (3, "p.example", "parent", "US"), (8, "q.example", "subsidiary", "DE"),
]


def make_inputs(spark, companies=None, hv=None, mv=None, naics=None, relations=None) -> Inputs:
    return Inputs(
        companies=spark.createDataFrame(GOLDEN_COMPANIES if companies is None else companies, COMPANY_SCHEMA),
        hv_contacts=spark.createDataFrame(GOLDEN_HV if hv is None else hv, HV_SCHEMA),
        mv_positions=spark.createDataFrame(GOLDEN_MV if mv is None else mv, MV_SCHEMA),
        company_naics=spark.createDataFrame(GOLDEN_NAICS if naics is None else naics, NAICS_SCHEMA),
        company_relations=spark.createDataFrame(GOLDEN_RELATIONS if relations is None else relations, REL_SCHEMA),
    )


@pytest.fixture(scope="session")
def golden(spark) -> Inputs:
    return make_inputs(spark)


def rows(df, *cols):
    """Sorted tuples of the chosen columns (all columns when none are named)."""
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))
