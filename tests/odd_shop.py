"""A small synthetic retail dataset covering the edge cases that the table schemas allow.

It includes skewed keys (a bestseller and a user who rated nearly everything), many identical products, ties,
duplicate rows, IDs whose code point order differs from their UTF-16 order, and null, NaN and infinite values
wherever they can occur.
"""

import random
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")
START = datetime(2024, 3, 9, 23, 30)

CATEGORIES = ["Garden", "Garden", "Pets", "Pets", "Tools", "garden", "Pets ", "", None]
BRANDS = ["Alder", "Alder", "Birch", "Cedar", "alder", "", None]
TAGS = ["solar", "quiet", "soft", "Solar", " quiet", "", "steel"]
PRODUCT_IDS = [f"P{n}" for n in range(56)] + ["p1", "P1 ", "P\uff5e", "P\U0001f33f"]
USER_IDS = [f"U{n}" for n in range(56)] + ["", "U\uff5e", "U\U0001f33f"]
RANKERS = ["editorial", "legacy", "search", "Search"]
MODEL_KEYS = ["cb", "ucf", "icf", "svd", "nmf", "ncf", "hybrid", "SVD", None]

# Synthetic point-of-sale CSV lines: a mix of valid and deliberately malformed records.
EXPORT_LINES = [
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
    "1,A1,PLAIN MUG,2,2024-02-29 23:59:59,1.50,70003.0,Veldmark",
    "1,A1,PLAIN MUG,2,2024-02-29 23:59:59,1.50,70003.0,Veldmark",
    '2,"A,2","9"" BOWL, blue ",-3.25,1969-12-31 23:59:59,"0",007,""',
    '3, a3 ,"""",,,,,',
    ",,,,,,,",
    "4,A4,CR\u00c8ME \\ \U0001f33f,1,2024-03-10 02:30:00,2,9223372036854775807,X",
    '5,A5,"' + 'long ""text"", ' * 3000 + '",1,2024-01-01 00:00:00,2,1,X',
    "",
    " ",
    "6,A6,cut line,1",
    "6,A6,one too many,1,2024-01-01 00:00:00,2,50,1,X",
    '7,A7,"unclosed,1,2024-01-01 00:00:00,2,1,X',
    '7,A7,in"side,1,2024-01-01 00:00:00,2,1,X',
    '7,A7,"after" ,1,2024-01-01 00:00:00,2,1,X',
    *(
        f"8,A8,number,{quantity},2024-01-01 00:00:00,2,1,X"
        for quantity in ("1e3", " 1", "+1", ".5", "5.", "NaN", '"1,5"', "\u0663")
    ),
    *(
        f"9,A9,customer,1,2024-01-01 00:00:00,2,{customer_id},X"
        for customer_id in ("1.5", "-1", "1.00", "9223372036854775808")
    ),
    *(
        f"10,A10,time,1,{date_part} 10:00:00,2,1,X"
        for date_part in ("2023-02-29", "2024-1-1")
    ),
    *(
        f"10,A10,time,1,2024-01-01{time_part},2,1,X"
        for time_part in ("T10:00:00", " 24:00:00", " 10:00:60")
    ),
]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def maybe_replace(value, *edge_values):
        return rng.choice(edge_values) if rng.random() < 0.15 else value

    def sample_list(values, max_size):
        return maybe_replace(rng.choices(values, k=rng.randint(0, max_size)), None)

    def sample_rating():
        return maybe_replace(
            rng.choice([1.0, 2.5, 3.3, 4.0, 4.0, 4.7, 5.0, 5.0]),
            None,
            NAN,
            INF,
            -INF,
            0.0,
            -1.0,
            8.0,
            5.5,
        )

    def sample_timestamp():
        return START + timedelta(
            minutes=rng.randrange(300), microseconds=rng.choice([0, 999_999])
        )

    def sample_price_limit():
        return rng.choice([None, None, None, 0.0, 10.0, 20.0, 35.0, -5.0, NAN, INF])

    def sample_top_n():
        return rng.choice([None, None, -1, 0, 1, 3, 5, 50])

    def sample_user_id():
        return rng.choice([*USER_IDS, "U0", "U0", "U0", "U-new", "U-unlisted"])

    def sample_product_id():
        return rng.choice([*PRODUCT_IDS, "P0", "P0", "P-delisted"])

    def make_product_attributes(index):
        if index % 3 == 2:
            return "Pets", "Birch", 10.0, 4.0, 0.25, "quiet|soft"
        if index == 4:
            return None, None, None, None, None, None
        return (
            rng.choice(CATEGORIES),
            rng.choice(BRANDS),
            maybe_replace(
                float(rng.randrange(5, 60)), None, NAN, INF, -INF, 0.0, -4.0, 900.0
            ),
            maybe_replace(rng.randrange(10, 51) / 10, None, NAN, INF),
            maybe_replace(rng.randrange(1, 21) / 20, None, NAN, INF, 0.0, -0.5),
            maybe_replace("|".join(rng.choices(TAGS, k=rng.randint(0, 4))), None),
        )

    edge_case_names = [
        'Say "hi", twice',
        "",
        None,
        " padded\t",
        "two\r\nlines\n",
        "back\\slash\\",
        "\U0001f33f",
    ]
    products = [
        (
            product_id,
            maybe_replace(f"Thing {product_id}", *edge_case_names),
            *make_product_attributes(i),
        )
        for i, product_id in enumerate(PRODUCT_IDS)
    ]

    pairs = [
        (user_id, sample_product_id())
        for user_id in USER_IDS
        for _ in range(rng.choice([1, 2, 4, 8, 12]))
    ]
    pairs += [("U0", product_id) for product_id in PRODUCT_IDS[4:]] + [
        (user_id, "P0") for user_id in USER_IDS[8:]
    ]
    pairs += [(user_id, "P7") for user_id in USER_IDS[::2]]
    interactions = [
        (*pair, sample_rating(), maybe_replace(rng.randrange(10**6), None))
        for pair in pairs
        if pair[1] != "P55"
    ]
    interactions += [
        ("U-steady", product_id, 3.3, 1) for product_id in PRODUCT_IDS[:3]
    ] + [("U-alone", "P-alone", 4.0, 2)]
    interactions += [
        ("U-invalid", "P1", None, 3),
        *interactions[:20],
        *[("U1", "P2", 4.0, 5)] * 60,
    ]

    events = [
        (
            i,
            sample_user_id(),
            sample_product_id(),
            sample_rating(),
            maybe_replace(rng.randrange(2 * 10**6), None),
            sample_timestamp(),
        )
        for i in range(700)
    ]
    descriptions = ["Paper Cup", "OPEN sign", "\u00a0 lamp\t\n", "TOY  BAG\u2003", " "]
    descriptions += ["K\u0130TCHEN", "\u212aitchen", "vase", None]
    invoice_lines = [
        (
            str(i // 3),
            maybe_replace(f"S{rng.randrange(25)}", None, "s1", " S1", ""),
            rng.choice(descriptions),
            maybe_replace(
                float(rng.choice([1, 2, 3, 12, 80])), None, NAN, INF, 0.0, -2.0, 0.5
            ),
            maybe_replace(
                sample_timestamp(), None, datetime(1969, 12, 31, 23, 59, 59, 500_000)
            ),
            maybe_replace(rng.randrange(1, 40) / 4, None, NAN, -INF, 0.0, -1.0),
            rng.choice(
                [7, maybe_replace(rng.randrange(-1, 30), None), rng.randrange(30)]
            ),
            maybe_replace("Veldmark", None),
        )
        for i in range(500)
    ]
    candidates = [
        (
            rng.choice(USER_IDS[:8]),
            rng.choice(RANKERS),
            sample_product_id(),
            maybe_replace(rng.randrange(-5, 25) / 2, None, NAN, INF, -INF),
            maybe_replace(rng.randrange(70) / 10, None, NAN, INF),
        )
        for _ in range(2500)
    ]
    candidates += [
        ("U9", "legacy", product_id, 1.0, None) for product_id in PRODUCT_IDS[:9]
    ] + [("U1", "silent", "P1", None, None)]

    def make_embedding(index):
        vector = [
            float(rng.randint(-1, 2)) if index % 2 else rng.gauss(0, 1)
            for _ in range(64)
        ]
        edge_cases = [
            [0.0] * 64,
            [0.1] * 64,
            None,
            vector[:63],
            [None, *vector[1:]],
            [NAN, *vector[1:]],
            [INF, *vector[1:]],
        ]
        return (
            edge_cases[index]
            if index < len(edge_cases)
            else [0.3, -0.7] * 32 if index % 3 == 0 else vector
        )

    def sample_interest():
        return maybe_replace(rng.random(), None, NAN, INF, 0.0, -1.0)

    def make_request(request_id):
        base_fields = (
            request_id,
            sample_timestamp(),
            maybe_replace(sample_user_id(), None, "U-alone"),
            rng.choice(MODEL_KEYS),
        )
        return (
            *base_fields,
            sample_list(CATEGORIES, 3),
            sample_price_limit(),
            sample_price_limit(),
            sample_list(BRANDS, 2),
            sample_top_n(),
        )

    def make_onboarding_form(form_id):
        base_fields = (
            form_id,
            sample_timestamp(),
            sample_list([*CATEGORIES, "Boats"], 3),
        )
        return (
            *base_fields,
            rng.choice([*BRANDS, None, "Nobody"]),
            sample_price_limit(),
            sample_top_n(),
        )

    shown_product_ids = [*PRODUCT_IDS[:30], None, "P-delisted"]
    shown_lists = [
        (
            i,
            sample_user_id(),
            rng.choice(RANKERS),
            rng.randint(1, 3),
            sample_timestamp(),
            sample_list(shown_product_ids, 14),
        )
        for i in range(150)
    ]
    return {
        "products": products,
        "shoppers": [
            (
                user_id,
                maybe_replace(30, None, -4),
                maybe_replace("F", None, ""),
                sample_interest(),
                sample_interest(),
                sample_interest(),
            )
            for user_id in [
                *USER_IDS[:50],
                *USER_IDS[-3:],
                "U-new",
                "U-steady",
                "U-alone",
                "U-invalid",
            ]
        ],
        "interactions": interactions,
        "rating_feedback": events + rng.sample(events, 100),
        "invoice_lines": invoice_lines + invoice_lines[:30],
        "invoice_exports": [
            (line_no, "till.csv", line)
            for line_no, line in enumerate(EXPORT_LINES, start=1)
        ],
        "rec_requests": [make_request(request_id) for request_id in range(300)],
        "onboarding_forms": [make_onboarding_form(form_id) for form_id in range(90)],
        "blocked_products": [
            (sample_user_id(), sample_product_id()) for _ in range(120)
        ]
        * 2,
        "candidate_scores": candidates,
        "shown_lists": [
            *shown_lists,
            (900, "U1", "silent", 1, START, None),
            (901, "U1", "silent", 2, START, [None]),
        ],
        "embeddings": [(i, make_embedding(i)) for i in range(60)],
    }
