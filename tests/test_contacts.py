"""Contact matching: salting changes nothing, companies with several keys count the union."""

from pyspark.sql import functions as F

from concordia.operators import contacts
from concordia.operators.skew import salted_join
from tests.conftest import rows


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(k % 3, i) for i, k in enumerate(range(200))], "k int, v int")
    small = spark.createDataFrame([(0, "a"), (1, "b"), (1, "c")], "k int, w string")
    for how in ("inner", "left_semi", "left"):
        assert rows(salted_join(big, small, ["k"], how, salt_from="v", buckets=7)) == rows(big.join(small, ["k"], how))


def test_several_keys_count_the_union_and_shared_keys_count_fully(spark):
    # Made-up contacts: the hot key (h.example, DE) holds most of them.
    hv = [(c, "h.example", "DE", None, "staff", "0", "0", None) for c in range(1, 60)]
    hv += [(5, "h.example", "GB", None, "mgr", "0", "0", None), (70, "h.example", "GB", None, "vp", "0", "0", None)]
    hv += [(71, "h.example", "", "DE", "dir", "0", "0", None), (72, "h.example", None, None, "vp", "0", "0", None)]
    hv_df = spark.createDataFrame(hv, "contactid bigint, domain string, primaryCountry string, personalCountry string, "
                                      "lvl string, isSuspended string, isDeleted string, updated_at timestamp")
    scope = spark.createDataFrame(
        [(1, "h.example", "DE"), (1, "h.example", "GB"), (2, "h.example", "DE"), (3, "h.example", "US"),
         (4, "h.example", None)],
        "company_id bigint, primary_domain string, company_country string",
    )
    q = contacts.qualifying_contacts(hv_df)
    got = rows(contacts.count_contacts_by_group(scope, q, ["company_id"]), "company_id", "n", "n_mgr")
    assert got == [(1, 60, 2), (2, 59, 0), (3, 1, 1)]


def test_pair_join_equals_plain_join_at_any_number_of_salts(spark):
    from concordia.operators.skew import key_salts, pair_join

    many = spark.createDataFrame([(i % 3 if i < 9 else 0, i) for i in range(60)] + [(None, 99)], "k int, v int")
    few = spark.createDataFrame([(0, "a"), (0, "b"), (1, "c"), (None, "n")], "k int, w string")
    for left, right in ((many, few), (few, many)):
        for pairs, salted in ((1000, []), (10, [0]), (1, [0, 1])):
            salts = key_salts(left, right, "k", pairs)
            assert sorted(r.k for r in salts.collect()) == salted
            assert rows(pair_join(left, right, "k", salts)) == rows(left.join(right, "k"))


def test_corrections_do_not_depend_on_the_number_of_salts(spark, golden):
    from concordia.config import Policy
    from concordia.operators import election, propagation

    masters = election.elect_masters(golden.companies, golden.hv_contacts, golden.mv_positions).cache()
    once, spread = (propagation.attribute_corrections(masters, golden.companies, propagation.EMPLOYEE_COUNT, Policy(pairs_per_task=n)) for n in (10**7, 1))
    assert rows(once) == rows(spread) != []


def test_contacts_are_read_once_whatever_keys_companies_have(spark):
    # Made-up contacts and companies: one company at two places, one at a single place.
    seen = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def manager(contact):
        seen.add(1)
        return contact % 2 == 0

    places = spark.range(40).select(F.lit("h.example").alias("primary_domain"), F.when(F.col("id") < 30, "DE").otherwise("GB").alias("company_country"), F.col("id").alias("contactid"))
    scope = spark.createDataFrame([(1, "h.example", "DE"), (1, "h.example", "GB"), (2, "h.example", "GB")], "company_id bigint, primary_domain string, company_country string")
    got = rows(contacts.count_contacts_by_group(scope, places.withColumn("is_mgr", manager.asNondeterministic()("contactid")), ["company_id"]), "company_id", "n", "n_mgr")
    assert got == [(1, 40, 20), (2, 10, 5)]
    assert seen.value == 40


def test_siblings_meet_their_masters_without_a_shuffle_before(spark, golden):
    from concordia.config import DEFAULT_POLICY
    from concordia.operators import propagation

    siblings = propagation._sibling_side(golden.companies, propagation.LOGO, DEFAULT_POLICY, None)
    assert "Exchange" not in siblings._jdf.queryExecution().executedPlan().toString()
