"""Synthetic CSV inputs, small enough to compute the expected reports by hand.

customer  block            products                                     All     C       B       A
ann       010010001001000  A at Gold thresholds, C at Bronze ones       Gold    Silver  Bronze  Gold
bob (x2)  010010001001001  B just under Gold, A without a warranty      Silver  Bronze  Silver  Bronze
cy        110010002002000  Gold with an unmapped model code             Gold    Bronze  Bronze  Bronze
dee       110010002002000  two that each meet only one threshold        Bronze  Bronze  Bronze  Bronze
eve       110010002002000  Gold B, but reported in another state        Gold    Bronze  Gold    Bronze
fay       110010002009999  none; block and group not in base tables     Bronze  Bronze  Bronze  Bronze
"""

from __future__ import annotations

from pathlib import Path

from tests.support import PRODUCT_HEADER, write_lines
from tierscope import Folders, RunConfig
from tierscope.domain import BLOCK_GROUPS, BLOCKS, COUNTIES, STATES, TRACTS

ZERO_COUNTS = (0,) * 13
_ANN_COUNTS = (1, 0, 0, 1, 0, 1, 0, 1, 0, 0, 0, 0, 1)
_BOB_COUNTS = (2, 0, 2, 0, 2, 0, 0, 0, 2, 0, 2, 0, 0)
_ANN_AND_BOB_COUNTS = (3, 0, 2, 1, 2, 1, 0, 1, 2, 0, 2, 0, 1)
_CY_TO_EVE_COUNTS = (3, 1, 0, 2, 3, 0, 0, 2, 0, 1, 3, 0, 0)
_CY_TO_FAY_COUNTS = (4, 2, 0, 2, 4, 0, 0, 3, 0, 1, 4, 0, 0)

# Each tuple holds the total, then the Bronze, Silver and Gold counts for all models, C, B and A.
EXPECTED_COUNTS = {
    BLOCKS: {
        "010010001001000": _ANN_COUNTS,
        "010010001001001": _BOB_COUNTS,
        "110010002002000": _CY_TO_EVE_COUNTS,
        "990010001001000": ZERO_COUNTS,
    },
    BLOCK_GROUPS: {
        "010010001001": _ANN_AND_BOB_COUNTS,
        "110010002002": _CY_TO_EVE_COUNTS,
    },
    TRACTS: {"01001000100": _ANN_AND_BOB_COUNTS, "11001000200": _CY_TO_FAY_COUNTS},
    COUNTIES: {
        "01001": _ANN_AND_BOB_COUNTS,
        "11001": _CY_TO_FAY_COUNTS,
        "99001": ZERO_COUNTS,
    },
    STATES: {"01": _ANN_AND_BOB_COUNTS, "11": _CY_TO_FAY_COUNTS},
}

NAME = ' The "Old" Town, east\\ '


def expected_report(level):
    """Return the expected report rows for a level: geoid, the two base attributes and the counts."""
    return [
        (geoid, NAME, None, *counts) for geoid, counts in EXPECTED_COUNTS[level].items()
    ]


def write_csv_inputs(root: Path) -> RunConfig:
    """Write the CSV inputs under ``root`` and return the config for a national run that reads them."""
    write_lines(
        root / "customer/c5/c5.csv",
        "GEOID,customer_flag,customer_id,latitude,longitude",
        "010010001001000,True,ann,32.5,-86.5",
        "010010001001001,True,bob,N/A,",
        "010010001001001,True,bob,N/A,",
        "110010002002000,True,cy,38.9,-77",
        "110010002002000,True,dee,38.9,-77",
        "110010002002000,True,eve",
        "110010002009999,True,fay,38.9,-77,surplus",
        "110010002002000,True,,38.9,-77",
        "110010002002000,true,gus,38.9,-77",
        ",True,hal,38.9,-77",
    )
    write_lines(
        root / "product/vp3/product_1.csv",
        PRODUCT_HEADER,
        "001,ann,010010001001000,1,1000,200,1",
        "001,bob,010010001001001,2,999,200,1",
        '"Ash, ""Elm""",cy,110010002002000,3,5000,5000,1',
        "001,dee,110010002002000,1,100,49,1",
        "001,,110010002002000,1,1000,200,1",
    )
    write_lines(
        root / "product/vp3/product_2.csv",
        PRODUCT_HEADER,
        "002,ann,010010001001000,4,100,50,1",
        "002,bob,010010001001001,1,1000,200,0",
        "002,dee,110010002002000,1,,50,1",
        "002,eve,010010001001000,2,1000,200,1",
        "002,gus,110010002002000,2,1000,200,1",
    )
    write_lines(root / "product/vp3/products.csv", "not,a,product,file")
    write_lines(root / "product/vp3/product_1.csv.bak", "not,a,product,file")
    for level, counts in EXPECTED_COUNTS.items():
        rows = (f'{geoid}," The ""Old"" Town, east\\ ",' for geoid in counts)
        write_lines(
            root / f"base/{level.name}BaseData.csv", "GEOID,Name,Customer.Notes", *rows
        )
    return RunConfig(Folders.under(str(root)))
