"""Tests that compare job output with hand-computed results, covering ties, nulls and boundary values."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.support import (
    PRODUCT_HEADER,
    TABLE_TYPES,
    assert_rows_equal,
    make_delivery_rows,
    feed_timestamp,
    write_tables,
)
from tierscope.analytics import cover_plans
from tierscope.analytics.equity import coverage_by_income_decile
from tierscope.analytics.footprints import business_footprint
from tierscope.analytics.market import business_exit_impact, market_concentration
from tierscope.analytics.quality import best_product_per_customer
from tierscope.audits.geographies import base_hierarchy_audit
from tierscope.audits.products import product_block_agreement
from tierscope.changes.history import weekly_coverage_snapshots
from tierscope.plans.base_data import generate_base_tables
from tierscope.plans.deliveries import (
    audit_product_headers,
    load_base_files,
    load_customer_files,
)
from tierscope.plans.rollups import coverage_distinct_customers
from tierscope.plans.versions import product_version_diff

# (max power, min power, warranty) values at and just below each tier's thresholds.
GOLD = (1000, 200, 1)
SILVER = (100, 50, 1)
NEARLY_GOLD = (1000, 199, 1)
NEARLY_SILVER = (99, 50, 1)
NO_WARRANTY = (1000, 200, 0)

BLOCK = "010010001001000"
NEXT_BLOCK = "010010001001001"
FAR_BLOCK = "020010001001000"


def home(customer_id, geoid=BLOCK, flag="True"):
    return customer_id, None, None, geoid, flag


def offer(business_id, customer_id, quality=SILVER, model=1, block=BLOCK):
    return business_id, customer_id, block, model, *quality


def make_base_row(table, geoid, **values):
    return [geoid, *(values.get(name) for name in list(TABLE_TYPES[table])[1:])]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def test_exit_impact(run):
    locations = [
        home("ann"),
        home("ann", None),
        home("bob"),
        home("cy"),
        home("di"),
        home("ed"),
        home("flo", flag="true"),
    ]
    offers = [
        *(
            offer("A", "ann", GOLD),
            offer("A", "ann", GOLD),
            offer("A", "ann"),
            offer("D", "ann", NEARLY_SILVER),
        ),
        *(offer("A", "bob", GOLD), offer(None, "bob", NEARLY_GOLD)),
        *(offer("A", "cy", GOLD), offer("B", "cy", GOLD)),
        *(offer("B", "di"), offer("D", "di", NO_WARRANTY)),
        *(offer("B", "ed"), offer(None, "ed"), offer("B", "flo")),
    ]
    actual = run(business_exit_impact, customer_locations=locations, products=offers)
    assert_rows_equal(actual, [("A", 1, 2, 0), ("B", 0, 0, 1), ("D", 0, 0, 0)])


def test_cover_plan_breaks_ties_by_code_point_and_stops_at_full_coverage(
    run, monkeypatch
):
    iteration_inputs = []
    best_additions = cover_plans._best_additions
    monkeypatch.setattr(
        cover_plans,
        "_best_additions",
        lambda df: iteration_inputs.append(df) or best_additions(df),
    )
    locations = [
        home("ann"),
        home("ann"),
        home("bob"),
        home("cy"),
        home("cy", FAR_BLOCK),
        home("di", None),
    ]
    offers = [
        offer("a", "ann"),
        offer("a", "cy"),
        offer("Z", "ann"),
        offer("Z", "bob"),
        offer("b", "bob"),
    ]
    offers += [offer(None, "cy"), offer("A", "cy", NEARLY_SILVER), offer("c", "di")]
    actual = run(
        cover_plans.business_cover_plan, customer_locations=locations, products=offers
    )
    assert_rows_equal(
        actual, [("01", 1, "Z", 3, 3), ("01", 2, "a", 1, 4), ("02", 1, "a", 1, 1)]
    )
    assert [df.count() for df in iteration_inputs] == [4, 1]


def test_footprint(run):
    locations = [
        home("ann"),
        home("ann"),
        home("bob", f"{BLOCK}.0"),
        home("cy", NEXT_BLOCK),
    ]
    locations += [home("cy", "2"), home("cy", None)]
    offers = [
        offer("A", "ann", GOLD),
        offer("A", "ann"),
        offer("A", "bob", NEARLY_GOLD, block=FAR_BLOCK),
    ]
    offers += [offer("A", "cy"), offer("B", "cy", NO_WARRANTY), offer(None, "cy", GOLD)]
    actual = run(business_footprint, customer_locations=locations, products=offers)
    assert_rows_equal(actual, [("A", "01", 4, 2, 2), ("A", "2", 1, 0, 1)])


def test_concentration(run):
    locations = [
        home("ann"),
        home("ann"),
        home("bob"),
        home("bob", FAR_BLOCK),
        home("bob", None),
        home("cy", "03001"),
    ]
    offers = [
        offer("a", "ann"),
        offer("a", "ann", GOLD),
        offer("Z", "ann"),
        offer("c", "bob"),
        offer(None, "cy"),
    ]
    actual = run(market_concentration, customer_locations=locations, products=offers)
    assert_rows_equal(
        actual, [("01001", 3, (4 + 4 + 1) / 25, "Z", 0.4), ("02001", 1, 1.0, "c", 1.0)]
    )


def test_best_product(run):
    # Each customer's best offer is listed first and ranks worse on every lower-priority criterion.
    offers_by_customer = {
        "quality": [
            offer("B", "quality", GOLD, None),
            offer("A", "quality", (2000, 199, 1), 1),
        ],
        "model": [offer("B", "model", SILVER, 4), offer("A", "model", NEARLY_GOLD, 3)],
        "max": [offer("B", "max", (-1, 0, 1)), offer("A", "max", (None, 500, 1))],
        "min": [offer("B", "min", (100, 51, 1)), offer("A", "min")],
        "name": [
            offer("Z", "name", model=3),
            offer("a", "name", model=0),
            offer(None, "name", model=0),
        ],
        "code": [
            offer("A", "code", model=3),
            offer("A", "code", model=None),
            offer("A", "code", model=None),
        ],
    }
    locations = [*map(home, offers_by_customer), home("code"), home("nothing")]
    offers = [
        offer("A", "stranger"),
        *(row for rows in offers_by_customer.values() for row in reversed(rows)),
    ]
    assert_rows_equal(
        run(best_product_per_customer, customer_locations=locations, products=offers),
        [
            ("quality", "Gold", "B", None, 1000, 200, 2),
            ("model", "Silver", "B", 4, 100, 50, 2),
            ("max", "Bronze", "B", 1, -1, 0, 2),
            ("min", "Silver", "B", 1, 100, 51, 2),
            ("name", "Silver", "Z", 3, 100, 50, 3),
            ("code", "Silver", "A", 3, 100, 50, 3),
        ],
    )


def test_block_agreement(run):
    locations = [home("ann"), home("ann"), home("ann", FAR_BLOCK)]
    locations += [home("bob", None), home("cy", flag="False"), home("di", "0")]
    reported_blocks = [
        BLOCK,
        f"{BLOCK}.0",
        NEXT_BLOCK,
        "010010001002000",
        "01001",
        "01999",
        FAR_BLOCK,
        "03",
        None,
    ]
    offers = [offer("A", "ann", block=block) for block in reported_blocks]
    offers += [
        offer("A", "bob"),
        offer("A", "cy"),
        offer("A", None, block=None),
        offer("A", "di", block="0"),
    ]
    assert_rows_equal(
        run(product_block_agreement, customer_locations=locations, products=offers),
        [
            *(
                ("01", "Blocks", 2),
                ("01", "Block Groups", 1),
                ("01", "Tracts", 1),
                ("01", "Counties", 1),
            ),
            *(
                ("01", "States", 1),
                ("02", "Blocks", 1),
                ("03", "other_state", 1),
                (None, "no_geoid", 1),
            ),
            *(
                ("01", "no_geoid", 1),
                ("01", "no_customer", 1),
                (None, "no_customer", 1),
                ("0", "Blocks", 1),
            ),
        ],
    )


def test_income_deciles(run):
    incomes = ["9", "010", "10", "999999999", "1000000000", "250,000+", "-999999", None]
    block_groups = [
        make_base_row("base_block_groups", f"01001000100{i}", median_income=text)
        for i, text in enumerate(incomes)
    ]
    locations = [home("ann"), home("ann"), home("bob", "010010001002000")]
    locations += [home("cy", "010010001005"), home("di", FAR_BLOCK)]
    offers = [
        offer("A", "ann", GOLD),
        offer("A", "bob", NEARLY_GOLD),
        offer("A", "cy", NEARLY_SILVER),
    ]
    actual = run(
        coverage_by_income_decile,
        customer_locations=locations,
        products=offers,
        base_block_groups=block_groups,
    )
    assert_rows_equal(
        actual,
        [
            (1, 1, 0, 0, 0, 0),
            (3, 2, 3, 0, 1, 2),
            (8, 1, 0, 0, 0, 0),
            (None, 4, 1, 1, 0, 0),
        ],
    )


def test_distinct_customers(run):
    locations = [
        home("ann"),
        home("ann"),
        home("ann", NEXT_BLOCK),
        home("bob", "01"),
        home("bob", None),
        home(None),
    ]
    assert_rows_equal(
        run(
            coverage_distinct_customers,
            customer_locations=locations,
            products=[offer("A", "ann", GOLD)],
        ),
        [
            ("Blocks", BLOCK, 2, 1, 0, 0, 1),
            ("Blocks", NEXT_BLOCK, 1, 1, 0, 0, 1),
            ("Block Groups", "010010001001", 3, 1, 0, 0, 1),
            ("Tracts", "01001000100", 3, 1, 0, 0, 1),
            ("Counties", "01001", 3, 1, 0, 0, 1),
            *(
                (level, "01", 1, 1, 1, 0, 0)
                for level in ("Blocks", "Block Groups", "Tracts", "Counties")
            ),
            ("States", "01", 4, 2, 1, 0, 1),
        ],
    )


def test_hierarchy_audit(run):
    populations = {
        "base_blocks": {
            BLOCK: "3",
            NEXT_BLOCK: "04",
            "010010001002000": "N/A",
            FAR_BLOCK: "1",
        },
        "base_block_groups": {"010010001001": "5", "010010001002": "9"},
        "base_tracts": {"01001000100": "14", "03001000100": "1"},
        "base_counties": {"01001": "999"},
        "base_states": {"01": "1", "02": None},
    }
    tables = {
        name: [
            make_base_row(name, geoid, population=text) for geoid, text in rows.items()
        ]
        for name, rows in populations.items()
    }
    assert_rows_equal(
        run(base_hierarchy_audit, **tables),
        [
            ("Blocks", FAR_BLOCK, "no_parent", None),
            ("Block Groups", "010010001001", "population_differs", -2),
            ("Tracts", "03001000100", "no_parent", None),
            ("Tracts", "03001000100", "no_children", None),
            ("States", "02", "no_children", None),
        ],
    )


def test_header_audit(run):
    reversed_header = ",".join(reversed(PRODUCT_HEADER.split(",")))
    headers = {
        "product_1.csv": ("", "unreadable"),
        "product_2.csv": ('"business_id', "unreadable"),
        "product_3.csv": (f"{PRODUCT_HEADER},", "unknown_column"),
        "product_4.csv": ("Business_id", "unknown_column"),
        "product_5.csv": (f"{PRODUCT_HEADER},product_tier", "incomplete"),
        "product_Z.csv": (reversed_header, "ok"),
        "product_a.csv": (PRODUCT_HEADER, "other_order"),
        "product_b.csv": (
            reversed_header.replace("product_tier", '"product_tier"'),
            "ok",
        ),
    }
    lines = [
        row
        for name, (header, _) in headers.items()
        for row in make_delivery_rows("north", name, header, "", " ")
    ]
    lines += [
        ("south", "product_1.csv", 2, "x"),
        *make_delivery_rows("south", "Product_2.csv", PRODUCT_HEADER),
    ]
    expected = [("north", name, *outcome, 1) for name, outcome in headers.items()]
    expected.append(("south", "product_1.csv", None, "unreadable", 1))
    assert_rows_equal(run(audit_product_headers, csv_lines=lines), expected)


def test_customer_files(run):
    data = [
        'True,"a,""b", 1.5 ,01,99,surplus',
        "",
        "true,bob,1,01",
        'True,,"1,5"',
        'True,,"1,5"',
        "True ,cy",
    ]
    lines = make_delivery_rows(
        "north", "c6.csv", "CUSTOMER_FLAG,customer_id,latitude,GEOID,geoid", *data
    )
    lines += make_delivery_rows(
        "north", "C6.csv", "customer_flag", "True"
    ) + make_delivery_rows("south", "c6.csv", "customer_id", "True")
    actual = run(load_customer_files, csv_lines=lines)
    assert_rows_equal(
        actual,
        [("north", 'a,"b', 1.5, None, "01"), *[("north", None, None, None, None)] * 2],
    )


def test_base_files(run):
    lines = make_delivery_rows(
        "north",
        "TractsBaseData.csv",
        "Name,geoid,GEOID",
        '" a,b",01,007,surplus',
        "",
        "x",
    )
    lines += make_delivery_rows("north", "StatesBaseData.csv", "Name", "x")
    lines += make_delivery_rows("north", "BaseData.csv.bak", "GEOID,a", "1,2")
    cells = [
        ("01", "Name", " a,b"),
        ("01", "GEOID", "007"),
        (None, "Name", "x"),
        (None, "GEOID", None),
    ]
    assert_rows_equal(
        run(load_base_files, csv_lines=lines),
        [("north", "Tracts", *cell) for cell in cells],
    )


def test_version_diff(run):
    null_offer = offer(None, None, (None, None, None), None, None)
    previous = [
        null_offer,
        null_offer,
        offer("A", "ann"),
        offer("A", "bob"),
        offer("A", "cy"),
        offer("A", "di", model=None),
    ]
    current = [
        null_offer,
        offer("A", "ann "),
        offer("A", "bob"),
        offer("A", "bob", GOLD),
        offer("A", "cy", block=None),
    ]
    assert_rows_equal(
        run(product_version_diff, products_previous=previous, products=current),
        [
            ("A", "ann", 1, "withdrawn", 1, 0),
            ("A", "ann ", 1, "added", 0, 1),
            ("A", "bob", 1, "changed", 1, 2),
            ("A", "cy", 1, "changed", 1, 1),
            ("A", "di", None, "withdrawn", 1, 0),
        ],
    )


def test_weekly_snapshots(run):
    week_hours = 168
    updates = [
        (
            1,
            feed_timestamp(week_hours),
            feed_timestamp(week_hours),
            "upsert",
            *offer("A", "ann", GOLD, None),
        ),
        (
            3,
            feed_timestamp(3 * week_hours - 1),
            feed_timestamp(8 * week_hours),
            "delete",
            *offer("A", "ann", GOLD, None),
        ),
        (
            2,
            feed_timestamp(3 * week_hours - 1),
            feed_timestamp(9 * week_hours),
            "upsert",
            *offer("A", "ann", GOLD, None),
        ),
        (
            4,
            feed_timestamp(5 * week_hours),
            feed_timestamp(5 * week_hours),
            "UPSERT",
            *offer("A", "ann", GOLD, None),
        ),
    ]
    actual = run(
        weekly_coverage_snapshots,
        customer_locations=[home("ann"), home("ann")],
        products=[offer("A", "ann", SILVER, None)],
        product_updates=updates,
        base_states=[
            make_base_row("base_states", "01"),
            make_base_row("base_states", "02"),
        ],
    )
    mondays = [dt.date(2024, 1, 1) + dt.timedelta(weeks=i) for i in range(9)]
    tier_counts = [(0, 2, 0), (0, 2, 0), (0, 0, 2), *[(2, 0, 0)] * 6]
    expected = [(day, "01", 2, *counts) for day, counts in zip(mondays, tier_counts)]
    assert_rows_equal(actual, expected + [(day, "02", 0, 0, 0, 0) for day in mondays])


def test_generated_base_data(run):
    blocks = [
        make_base_row(
            "base_blocks",
            BLOCK,
            population="007",
            housing_units="N/A",
            land_area_m2="9" * 12,
        ),
        make_base_row("base_blocks", NEXT_BLOCK, population="3", land_area_m2="9" * 13),
    ]
    surveys = [
        ("10", "100", "10"),
        ("10", "250,000+", "100.1"),
        ("0", "1", "99"),
        ("30", "-999999", "20.0"),
    ]
    block_groups = [
        make_base_row(
            "base_block_groups",
            f"01001000100{i}",
            population=weight,
            median_income=income,
            poverty_rate=rate,
        )
        for i, (weight, income, rate) in enumerate(surveys, 1)
    ]
    parent_areas = [("Tracts", "01001000100"), ("Counties", "01001"), ("States", "01")]
    assert_rows_equal(
        run(generate_base_tables, base_blocks=blocks, base_block_groups=block_groups),
        [
            ("Block Groups", "010010001001", 2, 10, 0, 10**12 - 1, 100, 10.0),
            ("Block Groups", "010010001002", 0, 0, 0, 0, 250_000, None),
            ("Block Groups", "010010001003", 0, 0, 0, 0, None, None),
            ("Block Groups", "010010001004", 0, 0, 0, 0, None, 20.0),
            *((*area, 2, 10, 0, 10**12 - 1, 100, 17.5) for area in parent_areas),
        ],
    )
