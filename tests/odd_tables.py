"""A small, fully synthetic test dataset with a high rate of edge cases.

Values have low cardinality, so duplicates and ties are common. Keys are skewed: one bulk account,
one block and one business each account for about a third of the rows.
"""

from __future__ import annotations

import datetime as dt
import random
from itertools import product

from tests.support import PRODUCT_HEADER, make_delivery_rows, feed_timestamp

BULK_ID = "0000000001"
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "UNKNOWN",
    "0000000002 ",
    " 0000000003",
    "4",
    "000005",
    'a,"b"',
    "Zoë",
    "\U0001f3e0",
]
IDS = [f"{number:010d}" for number in range(2, 260)] + EDGE_CASE_IDS * 3

# The last two values sort in opposite order by code point and by UTF-16 code unit.
BUSINESSES = [f"{number:06d}" for number in range(2, 14)] + [
    None,
    "",
    'Ash, "Elm"',
    "Érable",
    "Ａ",
    "\U0001f332",
]

BLOCKS = [
    "".join(parts)
    for parts in product(
        ("06", "11", "72"),
        ("001", "003"),
        ("000100", "000200", "000300"),
        ("1", "2"),
        ("000", "001", "002"),
    )
]
EDGE_CASE_GEOIDS = [
    None,
    "",
    "1",
    "6",
    "11",
    "11001",
    "XX0010001001000",
    "990010001001000",
    "110010001001999",
    "60010001001001",
    " 60010001001001.0 ",
    "110010001001000.0",
    "110010001001000 ",
    " 110010001001000",
    "1.1001E+14",
    "110010001001000;060010001001000",
    "١١0010001001000",
]
EDGE_CASE_POSITIONS = [
    (None, "-77.01"),
    ("N/A", "N/A"),
    ("", ""),
    ("40,701", "-77.01"),
    ("40.701°", "-77.01°"),
    (" 40.701", "-77.01"),
    ("0.000", "-0"),
    ("0", "0.001"),
    ("-0.001", "-0.001"),
    ("-77.01", "40.70"),
    ("40.70", "77.01"),
    ("40.73", "-77.03"),
    ("90", "0"),
    ("89.999", "180"),
    ("90.0001", "10"),
    ("10", "179.9999"),
    ("10", "-179.9999"),
    ("4.07e1", "-77"),
    ("40.", "-77"),
]
BOUNDARY_POWERS = [(100, 50), (99, 50), (100, 49), (1000, 200), (999, 200), (1000, 199)]
POWERS = [*BOUNDARY_POWERS, (25, 3), (10, 1), (250, 20), (2000, 500)]
INT32_MAX = 2**31 - 1
EDGE_CASE_POWERS = [
    (None, 200),
    (1000, None),
    (None, None),
    (0, 0),
    (-1, -1),
    (50, 300),
    (INT32_MAX, INT32_MAX),
    (-(2**31), 5),
]
REMARKS = [
    None,
    "",
    " padded ",
    'said "so", twice',
    "back\\slash\\",
    "#hash",
    "Çà et là",
    "null",
    "x" * 5_000,
]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    generator = _RowGenerator(seed)
    products = [generator.product() for _ in range(900)]
    return {
        "customer_locations": generator.with_copies(
            [generator.location() for _ in range(600)]
        ),
        "products": generator.with_copies(products),
        "products_previous": generator.with_copies(
            products[:600] + [generator.product() for _ in range(200)]
        ),
        "base_blocks": [generator.block(geoid) for geoid in generator.geographies(15)],
        "base_block_groups": [
            (geoid, *generator.sizes(30), *generator.wealth())
            for geoid in generator.geographies(12)
        ],
        "base_tracts": [
            generator.named_area(geoid) for geoid in generator.geographies(11)
        ],
        "base_counties": [
            generator.named_area(geoid) for geoid in generator.geographies(5)
        ],
        "base_states": [generator.named_area(geoid) for geoid in ("06", "11", "56")],
        "state_codes": [
            ("06", "St. Anne's = North/South", "SA"),
            ("11", "Île 100%", "IL"),
            ("15", "Nobody", "NB"),
        ],
        "csv_lines": _generate_deliveries(generator),
        "location_updates": generator.with_copies(
            [
                generator.update(update_id, generator.location())
                for update_id in range(400)
            ]
        ),
        "product_updates": generator.with_copies(
            [
                generator.update(
                    update_id, generator.change_of(generator.choice(products))
                )
                for update_id in range(600)
            ]
        ),
    }


class _RowGenerator(random.Random):
    """Generates random rows and column values."""

    def mostly(
        self, default: object, alternatives: list, probability: float = 0.8
    ) -> object:
        return default if self.random() < probability else self.choice(alternatives)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.sample(rows, len(rows) // 10)
        return self.sample(rows, len(rows))

    def geographies(self, digits: int) -> list[str]:
        """Return most of the GEOIDs that have customers, plus one that has none."""
        geoids = sorted({block[:digits] for block in BLOCKS})
        return [
            geoids[0],
            *(geoid for geoid in geoids[1:] if self.random() < 0.9),
            "560090009009000"[:digits],
        ]

    def sizes(self, population: int) -> tuple:
        edge_cases = [None, "", "0", "N/A", "-5", "007", "1234567890", "12 "]
        return tuple(
            self.mostly(str(size), edge_cases)
            for size in (population, self.randint(1, 20), self.randint(1, 9999))
        )

    def wealth(self) -> tuple:
        income = self.mostly(
            str(self.randint(2, 12) * 9_000),
            [None, "0", "-999999", "250,000+", "999999999"],
        )
        return income, self.mostly(
            f"{self.uniform(0, 40):.1f}", [None, "-", "100", "100.1", "7."]
        )

    def block(self, geoid: str) -> tuple:
        latitude, longitude = _block_coordinates(geoid)
        point = self.mostly(
            (f"{latitude:+011.7f}", f"{longitude:+012.7f}"), EDGE_CASE_POSITIONS, 0.9
        )
        return geoid, *self.sizes(10), self.choice(["U", "R", None]), *point

    def named_area(self, geoid: str) -> tuple:
        return (
            geoid,
            self.mostly(f"Area {geoid}, east", REMARKS),
            *self.sizes(60),
            *self.wealth(),
            self.choice(REMARKS),
        )

    def location(self) -> tuple:
        block = self.mostly(BLOCKS[0], BLOCKS, 1 / 3)
        position = [
            f"{degrees + self.uniform(-0.01, 0.01):.4f}"
            for degrees in _block_coordinates(block)
        ]
        flag = self.mostly("True", [None, "False", "true", "True ", "1"], 0.9)
        customer_id = self.mostly(BULK_ID, IDS, 1 / 3)
        return (
            customer_id,
            *self.mostly(position, EDGE_CASE_POSITIONS),
            self.mostly(block, EDGE_CASE_GEOIDS),
            flag,
        )

    def product(self) -> tuple:
        return (
            self.mostly("000001", BUSINESSES, 1 / 3),
            self.mostly(BULK_ID, IDS, 1 / 3),
            self.mostly(self.mostly(BLOCKS[0], BLOCKS, 1 / 3), EDGE_CASE_GEOIDS),
            self.mostly(self.choice([1, 2, 4]), [None, 0, 3]),
            *self.mostly(self.choice(POWERS), EDGE_CASE_POWERS),
            self.mostly(1, [0, 0, 2, None], 0.7),
        )

    def change_of(self, offer: tuple) -> tuple:
        """Return the offer with new non-key values, or occasionally an entirely new offer."""
        new_offer = self.product()
        return self.mostly((*offer[:4], *new_offer[4:]), [new_offer])

    def update(self, update_id: int, row: tuple) -> tuple:
        """Generate an update within a microsecond of midnight to exercise day and week boundaries."""
        changed_at = feed_timestamp(24 * self.randrange(56)) + dt.timedelta(
            microseconds=self.choice([-1, 0, 0, 1])
        )
        delay = dt.timedelta(
            hours=self.choice([0, 1, 24, 240]), microseconds=self.choice([0, 1])
        )
        operation = self.mostly(
            "upsert",
            ["delete", "delete", "delete", "delete", None, "UPSERT", "touch"],
            0.7,
        )
        return update_id, changed_at, changed_at + delay, operation, *row


def _block_coordinates(block: str) -> tuple[float, float]:
    """Return a block's (latitude, longitude). Blocks in a state are about 1 km apart; states are far apart."""
    index = BLOCKS.index(block) if block in BLOCKS else 0
    return 40.70 + 0.009 * (index % 6) + index // 36, -77.0 - 0.013 * (index // 6 % 6)


def _to_csv_line(*values: object) -> str:
    fields = ("" if value is None else str(value) for value in values)
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set('",') else field
        for field in fields
    )


def _generate_deliveries(generator: _RowGenerator) -> list[tuple]:
    def make_product_lines(count: int, step: int = 1) -> list[str]:
        return [
            _to_csv_line(*row[::step])
            for row in (
                PRODUCT_HEADER.split(","),
                *(generator.product() for _ in range(count)),
            )
        ]

    # The corrupt lines below are synthetic test data.
    malformed_lines = [
        "a,b",
        " ",
        "a,b,c,1,2,3,4,",
        'a"b,c,d,1,2,3,4',
        '"a"b,c,d,1,2,3,4',
        '"a,b,c,1,2,3,4',
        '"',
    ]
    invalid_number_lines = [
        f"a,b,c,1,{text},x,1"
        for text in ("100.0", " 100", "2147483648", "-", "1e3", "١٢", '"1""2"')
    ]
    valid_edge_case_lines = [
        "",
        ",,,,,,",
        '"","a,b","""",+1,"0001000",-2147483648,""',
        f"a,b,c,1,{'0' * 30}7,-0,1",
    ]
    rows = [
        *make_delivery_rows(
            "clean", "product_1.csv", *make_product_lines(120), *valid_edge_case_lines
        ),
        *make_delivery_rows(
            "clean",
            "product_.csv",
            ",".join(f'"{name}"' for name in PRODUCT_HEADER.split(",")),
        ),
        *make_delivery_rows("clean", "product_1.csv.bak", "junk", "junk"),
        *make_delivery_rows("clean", "Product_2.csv", "junk", "junk"),
        *make_delivery_rows("clean", "products.csv", "junk", "junk"),
        *make_delivery_rows("reversed", "product_1.csv", *make_product_lines(60, -1)),
        *make_delivery_rows(
            "mixed orders", "product_10.csv", *make_product_lines(20, -1)
        ),
        *make_delivery_rows("mixed orders", "product_9.csv", *make_product_lines(20)),
        *make_delivery_rows(
            "bad lines",
            "product_1.csv",
            *make_product_lines(40),
            *malformed_lines,
            *invalid_number_lines,
        ),
        *make_delivery_rows("bad lines", "product_2.csv", *make_product_lines(10)),
        *make_delivery_rows(
            "bad order and line",
            "product_1.csv",
            *make_product_lines(5, -1),
            "x,y,1,1,a,b,c",
        ),
        *make_delivery_rows("bad headers", "product_0.csv", "", "a,b,c,1,2,3,4"),
        *make_delivery_rows("bad headers", "product_1.csv", f'"{PRODUCT_HEADER}'),
        *make_delivery_rows("bad headers", "product_2.csv", f"{PRODUCT_HEADER},"),
        *make_delivery_rows("bad headers", "product_3.csv", PRODUCT_HEADER.upper()),
        *make_delivery_rows(
            "bad headers", "product_4.csv", f"{PRODUCT_HEADER},customer_id"
        ),
        *make_delivery_rows("bad headers", "product_5.csv", "customer_id", "a"),
        *make_delivery_rows("bad headers", "product_6.csv", *make_product_lines(3))[1:],
        *make_delivery_rows("bad headers", "product_7.csv", *make_product_lines(10)),
        *make_delivery_rows(
            "clean",
            "c6.csv",
            "customer_id,latitude,longitude,GEOID,customer_flag",
            *(_to_csv_line(*generator.location()) for _ in range(150)),
        ),
        *make_delivery_rows(
            "reversed",
            "c6.csv",
            "Customer_Flag,geoid,GEOID,,customer_id",
            "True",
            "",
            "True,11001,06,,a,more",
        ),
        *make_delivery_rows("reversed", "C6.csv", "customer_flag", "True"),
        *make_delivery_rows("bad headers", "c6.csv", "customer_id,geoid", "a,11001"),
        *make_delivery_rows(
            "clean",
            "Block GroupsBaseData.csv",
            'a,GeoId,,a,"x,y",GEOID',
            '1,007,2," ""3""",,5,6',
            "",
            "1",
        ),
        *make_delivery_rows("clean", "BaseData.csv", "GEOID,b", "11,N/A"),
        *make_delivery_rows("clean", "TractsBaseData.csv", "code,b", "11,2"),
    ]
    return generator.sample(rows, len(rows))
