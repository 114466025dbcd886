"""Small test cases for text preprocessing, search and suggestions. Email addresses and phone numbers are synthetic."""

import math
from decimal import Decimal

from tests.small_cases import Case
from tests.small_cases.catalog import products


def _products_with_names(*names: str | None) -> dict[str, list]:
    return products(*({"name": name} for name in names))


def _saved_search(query: str, kind: str = "search") -> dict[str, list]:
    return {"saved_searches": [(1, kind, query)]}


# Weight of a term that occurs once in a single-product corpus.
SINGLE_TERM_WEIGHT = math.log(4 / 3)
MARKUP = (
    "<p>a&amp;amp;<script>x</script><B>b</B><!-- c --> 010-0000-0000 \U0001f44d</p>"
)

CASES = {
    "multi_field_search": Case(
        products({"name": "red", "description": "red fox", "tags": ["fox"]})
        | _saved_search("red fox"),
        [
            ("best_fields", 5.2 * SINGLE_TERM_WEIGHT),
            ("most_fields", 8 * SINGLE_TERM_WEIGHT),
            ("cross_fields", 5 * SINGLE_TERM_WEIGHT),
        ],
        "mode score",
    ),
    "significant_tags": Case(
        products({"name": "lamp", "tags": ["lit", "lit", "home"]}, {"tags": ["home"]})
        | _saved_search("lamp"),
        [(1, 1, "lit", 1, 1, 1.0)],
    ),
    "product_facets": Case(
        products(
            {"name": "lamp", "category": "c", "price": Decimal(100_000)},
            {"brand": "Lamp"},
            {"name": "desk"},
        )
        | _saved_search("lamp"),
        [
            ("total", "all", 2, 1e5),
            ("category", "c", 1, 1e5),
            ("brand", "Lamp", 1, None),
            ("price_range", "100000-500000", 1, 1e5),
            *(
                ("price_range", bucket, 0, None)
                for bucket in ("0-100000", "500000-1000000", "1000000+")
            ),
        ],
        "facet bucket doc_count sum_price",
    ),
    "highlight_hits": Case(
        products(
            {"description": "No. A Lamp! lamps"},
            {"name": "lamp", "description": "Bright."},
            {"name": "lamp"},
        )
        | _saved_search("lamp"),
        [
            (1, "a", True, ["A <mark>Lamp</mark>!"]),
            (1, "b", False, ["Bright."]),
            (1, "c", False, []),
        ],
    ),
    "phrase_prefix_search": Case(
        _products_with_names("a red fox", "red big fox", "red fo red fox", None)
        | _saved_search("Red fo", "prefix"),
        [(1, "a", 1, "fox"), (1, "c", 0, "fo")],
    ),
    "autocomplete": Case(
        products(
            {"name": "Lamp Shade"},
            {"name": "lamp-shade", "sales_count": 5},
            {"name": "lmap"},
            {"name": "cmap"},
        )
        | _saved_search("lmap", "prefix"),
        [(1, 1, "lmap", 0, 0), (1, 2, "lamp shade", 1, 5)],
    ),
    "suggest_terms": Case(
        _products_with_names("lamp", "lamp", "lamb", "lump", "jamb")
        | _saved_search("lamb"),
        [
            ("always", 1, "lamp", 1, 2),
            ("always", 2, "lump", 2, 1),
            ("popular", 1, "lamp", 1, 2),
        ],
        "mode rank_no suggestion edits df",
    ),
    "suggest_phrases": Case(
        _products_with_names("red lamp", "red lamp", "leap")
        | _saved_search("red lmap"),
        [(1, 1, "red lamp", 1, 3.0, True)],
    ),
    "similar_products": Case(
        _products_with_names("red lamp", "red desk", "blue sofa")
        | {
            "saved_searches": [
                {"search_id": 1, "kind": "similar", "like_product_id": "a"}
            ]
        },
        [(1, 1, "b", math.log(1.6))],
    ),
    "duplicate_names": Case(
        _products_with_names("Café lamp", "LAMP, cafe lamp", "lamp", "!", "?", None),
        [("a", "cafe lamp", 2, "a"), ("b", "cafe lamp", 2, "a")],
    ),
    "clean_markup": Case(
        products({}) | {"pages": [(1, "/page", MARKUP)]},
        [("pages", "1", "a&amp; <B>b</B> 01000000000 good"), ("products", "a", None)],
    ),
    "gram_vocabulary": Case(
        {"documents": [(1, "Abab,\nx"), (2, "abab x abab"), (3, None)]},
        [
            ("shingle", "abab", 3, 2),
            *(("shingle", gram, 2, 2) for gram in ("x", "abab x")),
            *(("ngram", gram, 3, 2) for gram in ("aba", "bab", "abab")),
            *(("edge", gram, 3, 2) for gram in ("ab", "aba", "abab")),
        ],
    ),
    "email_terms": Case(
        {
            "documents": [
                (1, "Ann@Mail.example.org, ann@mail.example.org. b@host"),
                (2, None),
            ]
        },
        [(1, "ann@mail.example.org", "ann", "mail", "mail.example.org", 2)],
    ),
}
