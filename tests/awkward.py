"""Small randomized tables dense with edge cases: ties, duplicates, nulls and malformed text.

All values are synthetic, including the malformed pages and model replies.
"""

import random

from firmscope.functions.urls import URL_PREFIXES
from firmscope.record import CHOICES
from tests.support import at

DOMAINS = [
    *["hot.test"] * 12,
    *[f"firm{number}.test" for number in range(16)],
    *[
        "HOT.test",
        " hot.test\u00a0",
        "www.hot.test",
        "https://www.firm1.test/a@b?c",
        "me@firm2.test",
    ],
    *[
        "дом.test",
        "\u2003",
        "a" * 64 + ".test",
        "nodot",
        "{text}$1\\.test",
        '#"x",\n.test',
    ],
]
MISSING_MARKERS = [None, "", "N/A", "nan", "null"]
CATEGORIES = [
    *["Other"] * 4,
    "Healthcare",
    "Financial Service",
    "unknown",
    " None ",
    "Ünïque 𝒳",
]
PENDING_CATEGORIES = [
    *MISSING_MARKERS,
    "Unknown",
    "\u00a0Unknown\x1c",
    " nan ",
    "NaN",
    "\t",
]
INDUSTRIES = [
    *[
        "Pet Care",
        "Pet Care",
        "pet  care",
        " Pet Cars",
        "PET CAFE\u2003",
        "Crêperie",
        "CRÊPERIE",
    ],
    *["Creperie", "a", "ab", "𝒳b", " ", 'Bar, "Pub"\r\nand \\Inn'],
    *["wholesale trade in used farm machinery"] * 2,
    *["wholesale trade in usd farm machinerys", "whlesale trade in used farm machi"],
]
CONFIDENCES = [
    "85",
    "39",
    "40",
    "69",
    "70",
    "90",
    "100",
    "101",
    "-3.9",
    " 40 ",
    "1e2",
    "85%",
    "inf",
]
PAGES = [
    None,
    "",
    "<p>Parked: {domain}</p><script>1</script>",
    "<p>Parked: {domain}</p><!-- 2 -->",
    "<title>A small\n team</title><STYLE>p>b{}</STYLE >of <b>IN</b>dependents",
    "An Agency &amp; CONSULTANTS &lt;b&gt; &amp;lt; &notit; &#x1F600;&#150;&nbsp;{status}",
    "<!-- <script> -->a < b<a title='>' x=it's>startup<script>never closed",
    "x" * 2995 + " freelancer " + "𝒳" * 1200,
]
REPLIES = [
    *[
        '{"domain":"{domain}","category":"Healthcare","company_size":"solo","email_provider":"No",'
        '"other_industry_category":"N/A","website":"much_info","confidence":85}'
    ]
    * 3,
    '\u00a0```json\n{"domain":" WWW.{domain}","category":"Other","confidence":" 9_0 "}\n``` {x}',
    'Here: {"domain":7,"category":null,"company_size":"","email_provider":"Yes","confidence":85.7}',
    '{"category":"Other","category":"N/A","company_size":null,"website":[1, {"b":"é"}]}',
    '{"domain":"else.test","company_size":"nan","email_provider":false,"confidence":true}',
    '{"confidence":"85.7","domain":null}',
    '{"confidence":null,"Extra":{"category":1,"category":2}}',
    '{"confidence":NaN}',
    '{"category":"Other",}',
    '{"category":"Other"} {"category":"Other"}',
    "{}",
    '{"category":"cut off at 403',
    "no idea",
    " \n",
    "``````",
    None,
]
ERRORS = [
    *[None] * 12,
    "429",
    "429",
    "403 No QUOTA",
    "SERVICE_DISABLED",
    "Empty response",
    "500",
    "",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table except ``csv_uploads`` and ``vocabulary``."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp():
        return at(5 * rng.randrange(-2, 4), microseconds=pick([0, 0, 0, 1]))

    def random_day():
        return at(days=pick([-1, 0, 0, 6, 7, 21, 28]), microseconds=pick([0, -1]))

    def random_label(field: str):
        return pick([*CHOICES[field], *CHOICES[field], None, "nan", "Unknown", "odd "])

    def build_log_with_duplicates(entries: list[dict], id_column: str) -> list[dict]:
        rng.shuffle(entries)
        originals = [entry | {id_column: 7 * n - 50} for n, entry in enumerate(entries)]
        duplicates = rng.choices(originals, k=len(originals) // 5)
        return rng.sample(originals + duplicates, len(originals) + len(duplicates))

    def make_base_entry(row_id: int, attempts: list[int]) -> dict:
        return {
            "row_id": row_id,
            "domain": pick(DOMAINS),
            "run_name": pick(["night-1", "night-1", "night-2"]),
            "attempt": pick(attempts),
            "logged_at": at(pick([0, 60, 65, 5000])),
        }

    def make_fetch_entry(row_id: int) -> dict:
        base = make_base_entry(row_id, [0, 1, 1, 1, 2, 2, 3, 4, 5])
        page = pick(PAGES)
        return base | {
            "url": pick([*[URL_PREFIXES[(base["attempt"] - 1) % 4]] * 9, "ftp://"])
            + base["domain"],
            "status_code": pick([*[None] * 5, *[200] * 6, 99, 399, 400, 500, 600]),
            "content_type": pick(
                [*["text/html; charset=utf-8"] * 6, "Text/HTML", None]
            ),
            "error_class": pick(
                [*[None] * 5, "ReadTimeout", "SSLError", "ProxyError", "InvalidURL"]
            ),
            "error_text": pick([None, "Timeout", "Exceeded 30 redirects."]),
            "body": page and page.replace("{domain}", base["domain"]),
            "fetched_at": random_timestamp(),
        }

    def make_reply_entry(row_id: int) -> dict:
        base = make_base_entry(row_id, [0, 1, 1, 2, 2, 3, 3, 4])
        text, started = pick(REPLIES), random_timestamp()
        return base | {
            "key_name": pick(["first", "first", "second", "third"]),
            "reply": text and text.replace("{domain}", base["domain"]),
            "error_text": "429" if row_id % 9 == 0 else pick(ERRORS),
            "started": started,
            "ended": pick(
                [
                    None,
                    started,
                    at(seconds=1.005),
                    at(20, seconds=0.125),
                    at(seconds=-0.005),
                ]
            ),
            "pass_no": pick([1, 2, 2, 3, 7]),
        }

    def random_url():
        host = pick(["", "www.", "WWW.", "www.www."]) + f"h{rng.randrange(90)}.test"
        return pick(
            [
                *[f"https://{host}"] * 6,
                f"http://{host}:80/a://b",
                "https://park.test",
                "no url",
                "x://",
            ]
        )

    def generate_entries(make_entry, max_per_row: int) -> list[dict]:
        return [
            make_entry(row_id)
            for row_id in range(-5, 420)
            for _ in range(rng.randrange(max_per_row + 1))
        ]

    redirects = [
        (random_url(), pick([random_url(), random_url(), random_url(), None]))
        for _ in range(110)
    ]
    redirects += [(f"https://c{n}.test", f"https://c{n + 1}.test") for n in range(34)]
    redirects += [
        ("https://loop.test/a", "https://loop.test/b"),
        ("https://loop.test/b", "https://loop.test/a"),
    ]
    return {
        "domain_list": [
            {
                "row_id": row_id,
                "domain": pick(DOMAINS + MISSING_MARKERS),
                "category": pick(CATEGORIES + PENDING_CATEGORIES),
                "company_size": random_label("company_size"),
                "email_provider": random_label("email_provider"),
                "confidence": pick(CONFIDENCES + MISSING_MARKERS),
                "other_industry_category": pick(INDUSTRIES + MISSING_MARKERS),
                "website": random_label("website"),
                "website_status": pick(
                    ["reachable", "unreachable", "unreachable", "down", None]
                ),
                "website_reason": pick(["200", "200.0", "Timeout", *MISSING_MARKERS]),
                "added_at": random_day(),
            }
            for row_id in range(-3, 260)
        ],
        "signups": [
            {
                "row_id": row_id,
                "country": pick(["Peru", "Peru", "PERU ", "6.28", None, "NA"]),
                "domain": pick([*DOMAINS, *MISSING_MARKERS, f"new{row_id % 5}.test"]),
                "signed_up_at": random_day(),
            }
            for row_id in range(255, 410)
        ],
        "fetch_log": build_log_with_duplicates(
            generate_entries(make_fetch_entry, 4), "fetch_id"
        ),
        "reply_log": build_log_with_duplicates(
            generate_entries(make_reply_entry, 5), "reply_id"
        ),
        "rerun_log": build_log_with_duplicates(
            generate_entries(make_reply_entry, 6), "rerun_id"
        ),
        "redirect_hops": build_log_with_duplicates(
            [
                {
                    "from_url": from_url,
                    "to_url": to_url,
                    "status_code": 301,
                    "seen_at": random_day(),
                    "logged_at": at(),
                }
                for from_url, to_url in redirects
            ],
            "hop_id",
        ),
        "domain_reviews": [
            {"review_id": n, "domain": pick(DOMAINS), "reviewed_at": at(days=n % 2)}
            | {field: pick([*values[-3:], None]) for field, values in CHOICES.items()}
            for n in range(90)
        ],
        "prompt_profiles": [
            {
                "profile_name": "standard",
                "snippet_len": 9000,
                "prompt_template": "{text}{{domain}}{Text}",
            },
            {
                "profile_name": "evidence",
                "snippet_len": 7,
                "prompt_template": " $0\\{status}\n{text}{domain}",
            },
            {"profile_name": "silent", "snippet_len": -1, "prompt_template": "{text}"},
        ],
        "pages": [
            {
                "page_id": n,
                "url": pick([random_url(), random_url(), None]),
                "html": pick(PAGES),
            }
            for n in range(40)
        ],
        "industry_reviews": [
            {
                "industry_review_id": n,
                "domain": pick(DOMAINS),
                "reviewed_at": at(days=n % 2),
            }
            | {
                "other_industry_category": pick(
                    ["Bakery", " BAKERY", "boat  tours", "\u00a0", *MISSING_MARKERS]
                )
            }
            for n in range(60)
        ],
    }
