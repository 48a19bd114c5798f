"""Small edge-case input tables that satisfy the data contract but guarantee nothing more.

All data is synthetic, and much of it is deliberately malformed. Keys are skewed: one upload, area,
permit number, contact, lead and logged call each account for about a third of their table's rows.
"""

import json
import random
from datetime import timedelta

from permitloom.sources.schemas import SHEET_COLUMNS, SHEET_HEADERS
from tests.helpers import at, upload
from tests.sheet_builders import csv_file, workbook

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
HEADERS = list(SHEET_HEADERS.values())
NULL_LIKE_CELLS = [
    None,
    None,
    "",
    " ",
    "\t\n",
    "\xa0",
    WIDE_SPACE,
    "nan",
    " None ",
    "NULL",
    "n/a",
    "-",
]
TERRITORY_MAP = [
    ("Oakfield", "Ann / Bo / Cy"),
    ("OAK.FIELD", "Dee"),
    ("oakfield!", "Ann/Bo/Cy"),
    ("Mill End", "Bo"),
    ("Mill End North", "Cy/Ann"),
    ("Old Mill End", " Eve  van\xa0Dam "),
    ("Brookvale -", "Ann/Ann"),
    ("Brookvale", "Dee//Bo"),
    ("Grünau", "ann"),
    ("சைவுடிசாடு", "W" * 45 + " Long"),
    ("Fenwick", ""),
    ("Fernwick", "/"),
    ("Elm", "V" * 45),
    ("Unused", "Flo / Gus"),
    ("Seldom", "Hal / Ida / Jo / Kim / Lou / Max / Ned / Oz / Pia / Quin / Rob / Sue"),
    ("---", "Dee"),
    ("- -", "Dee"),
]
UNMAPPED_AREAS = [
    "Oakfeld",
    "Oakfields",
    "Xakfield",
    "Mill  Ends",
    "Fenwack",
    "Newtown",
    "NEW-TOWN",
]
CELL_VALUES_BY_COLUMN = {
    "applicant_name": [
        "Ravi",
        "Ravi K  Anand",
        f"Ravi{WIDE_SPACE}Rao",
        "\N{HOUSE BUILDING}" * 40,
        "\N{HOUSE BUILDING}" * 41,
        "Short Pvt Ltd",
        "The Very Long Builders and Promoters pvt ltd",
        "Vincent and all his family of the northern hills",
        "A name that has a space at forty places and goes on",
    ],
    "permit_date": [
        "05-01-2024",
        "31-02-2024",
        "5-1-2024",
        "29-02-1900",
        "10-10-1582",
        "01-01-0000",
    ],
    "application_date": [
        "5/1/2024",
        "05/01/2024",
        "30/12/2011",
        "1/13/2024",
        "1/1/24",
        "2024-1-5",
    ],
    "creation_time": [
        "2024-1-5 3:4:5",
        "2024-09-29 03:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 23:59:60",
        "2024-01-05T03:04:05",
        "2023-2-29",
        "2024-2-29",
    ],
    "nature": [
        "Small shop",
        "MALL",
        "small mall",
        "Premium  FSI",
        "premium fsi with 8 dwelling units",
        'warehouse,\n"type 1" \\ shed',
        "émall",
        "2 Service Apartments",
        "shed " * 3000 + "hospital",
    ],
    "dwelling_info": [
        "012 Units",
        "1,200",
        "-5",
        "Ten",
        "0",
        "9999",
        "10000",
        "9" * 15,
        "1" * 16,
    ],
    "square_feet": ["950", "950 sq.ft", "12,350", "big", "0" * 50 + "7", "7" * 50],
    "site_address": [
        "Plot 1, Old Mill End North, Oakfield",
        "Mill, End",
        "Oakfields Road",
        "Elm elm ELM - Brookvale",
        "x " * 2000 + "Grünau",
    ],
    "email": [
        "a@b",
        "no.at.sign",
        "A@Firm.example",
        "a@firm.example",
        "b@x.example; c@x.example",
    ],
    "mobile": [
        "+999 10357-76889",
        "1035776889.0",
        "0000000000",
        "12345",
        "1.0.0",
        "1.03e9",
    ],
}
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "null",
    "[]",
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    "{'data':[]}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    permits = [generator.permit(record_id) for record_id in generator.record_ids]
    return {
        "permits": permits,
        "uploads": generator.uploads(),
        "sheet_files": generator.sheet_files(permits),
        "territories": [
            {"priority": 7 * index - 20, "area": area, "owner": owner}
            for index, (area, owner) in enumerate(TERRITORY_MAP)
        ][::-1],
        "owner_ids": [
            {"owner": owner, "owner_id": owner_id}
            for owner, owner_id in {
                "Ann": "11",
                "Bo": None,
                "Cy": "",
                "Dee": " ",
                "": "7",
            }.items()
        ],
        "territory_edits": generator.log("edit_id", 60, generator.edit),
        "manual_assignments": generator.log("decision_id", 300, generator.decision),
        "push_responses": generator.log("call_id", 90, generator.batch_answer),
        "lead_responses": generator.log("call_id", 700, generator.lead_answer),
        "lead_details": generator.log("fetch_id", 500, generator.lookup),
        "lead_requests": generator.log("request_id", 80, generator.request),
        "sheet_drops": generator.log(
            "drop_id", 60, lambda: generator.drop(permits[:25])
        ),
    }


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.upload_ids = [2**40, *range(-2, 14)]
        self.record_ids = [
            *range(-50, 600),
            *(self.getrandbits(62) for _ in range(550)),
        ]
        self.shuffle(self.record_ids)
        self.areas = [
            area for area, _ in TERRITORY_MAP if area not in ("Unused", "Seldom")
        ] + UNMAPPED_AREAS

    def mostly_first(self, values):
        return values[0] if self.random() < 0.4 else self.choice(values)

    def dirty(self, text: str) -> str | None:
        if self.random() < 0.15:
            return self.choice(NULL_LIKE_CELLS)
        return self.choice([text] * 7 + [f" {text}\xa0", f"\t{text}\n"])

    def instant(self):
        day = self.choice(
            ["2023-03-31", "2023-12-31", "2023-12-31", "2024-02-29", "2024-06-30"]
        )
        offset = timedelta(
            seconds=300 * self.randrange(9), microseconds=self.choice([0, 0, 1])
        )
        return at(f"{day}T23:40") + offset

    def email(self) -> str | None:
        random_email = f"p{self.randrange(900)}@mail.example"
        return self.dirty(
            self.choice(
                [random_email, self.mostly_first(CELL_VALUES_BY_COLUMN["email"][::-1])]
            )
        )

    def mobile(self) -> str | None:
        random_mobile = str(5550000000 + self.randrange(900))
        return self.dirty(
            self.choice(
                [random_mobile, self.mostly_first(CELL_VALUES_BY_COLUMN["mobile"])]
            )
        )

    def lead_id(self) -> str:
        return self.mostly_first(["L0", "Unknown", *(f"L{i}" for i in range(200))])

    def log(self, id_col: str, num_ids: int, make_row) -> list[dict]:
        rows = [
            {id_col: row_id} | make_row()
            for row_id in self.sample(range(-9, 9 * num_ids), num_ids)
        ]
        rows += [self.choice(rows)] * (num_ids // 2) + self.sample(rows, num_ids // 10)
        self.shuffle(rows)
        return rows

    def permit(self, record_id: int) -> dict:
        choices = {
            name: CELL_VALUES_BY_COLUMN.get(name, ["Anand"]) for name in SHEET_COLUMNS
        }
        cells = {
            name: self.dirty(self.choice(values)) for name, values in choices.items()
        }
        permit_numbers = [
            "pp/1",
            "PP/1",
            "pending",
            *(f"PP/{i}" for i in range(2, 400)),
        ]
        area = "Seldom" if self.random() < 0.006 else self.mostly_first(self.areas)
        return cells | {
            "record_id": record_id,
            "upload_id": self.mostly_first(self.upload_ids),
            "loaded_at": self.instant(),
            "permission_no": self.dirty(self.mostly_first(permit_numbers)),
            "dwelling_info": cells["dwelling_info"] if self.random() < 0.6 else None,
            "area_name": self.dirty(area),
            "email": self.email(),
            "mobile": self.mobile(),
        }

    def uploads(self) -> list[dict]:
        overrides_by_id = {
            1: {"file_bytes": None, "probe_status": None},
            2: {"probe_status": None, "headers": None},
            3: {"probe_status": 201},
            4: {"headers": None},
            5: {"headers": []},
            6: {"headers": [None, " area NAME\xa0", *HEADERS[:11]]},
            7: {"headers": [None, "", *HEADERS[:12], "Area Name", "Extra", "Extra"]},
            8: {"headers": HEADERS[::-1], "file_bytes": 0},
        }
        upload_ids = [*self.upload_ids[:-1], 99]
        return [
            upload(
                upload_id,
                received_at=self.instant(),
                **overrides_by_id.get(upload_id, {}),
            )
            for upload_id in upload_ids
        ]

    def drop(self, permits: list[dict]) -> dict:
        path = self.mostly_first(
            ["/in/running.csv", "/in/a.XLSX", "/in/b.csv", "/in/notes.txt"]
        )
        rows = self.choice([permits[:6], self.choices(permits, k=9)])
        sheet_rows = [HEADERS, *([row[name] for name in SHEET_COLUMNS] for row in rows)]
        full_content = (
            workbook(Permits=sheet_rows) if path.endswith("X") else csv_file(sheet_rows)
        )
        content = self.choice([full_content] * 5 + [b"", full_content[:40]])
        return {"file_path": path, "landed_at": self.instant(), "content": content}

    def sheet_files(self, permits: list[dict]) -> list[dict]:
        sheet_rows = [
            HEADERS,
            *([row[name] for name in SHEET_COLUMNS] for row in permits[:150]),
        ]
        contents = {
            "whole.xlsx": workbook(Permits=sheet_rows),
            "cut.XLSX": workbook(Permits=sheet_rows)[:500],
            "whole.CSV": csv_file(sheet_rows),
            "unclosed.csv": csv_file(sheet_rows) + b'"',
            "empty.csv": b"",
        }
        return [
            {"file_id": file_id, "file_name": name, "content": content}
            for file_id, (name, content) in enumerate(contents.items())
        ]

    def edit(self) -> dict:
        area = self.mostly_first(
            ["Oakfield", "mill-end", "Mill End", "Elm", "!", *UNMAPPED_AREAS[3:]]
        )
        owner = self.choice(
            ["Ann/Bo/Cy", "Ann / Bo / Cy", "Bo", "Dee / Ann", "/", None, " "]
        )
        return {"edited_at": self.instant(), "area": area, "owner": owner}

    def decision(self) -> dict:
        record_id = self.mostly_first(self.record_ids[:200])
        owner = self.dirty("Ann/bo")
        return {"record_id": record_id, "decided_at": self.instant(), "owner": owner}

    def body(self, field: str, elements: list) -> str | None:
        valid_body = json.dumps({field: elements}, indent=self.choice([None, 1]))
        if self.random() < 0.75:
            return self.choice([valid_body, f"\n {valid_body}\r\n"])
        invalid_payloads = [
            {},
            {field: []},
            {field: None},
            {field: "[{}]"},
            {field.upper(): [{}]},
        ]
        wrong_schema_body = json.dumps(
            self.choice([*invalid_payloads, {field: {"status": "success"}}])
        )
        malformed_bodies = [
            valid_body[:-1],
            valid_body + "}",
            self.choice(MALFORMED_BODIES),
        ]
        return self.choice([wrong_schema_body, wrong_schema_body, *malformed_bodies])

    def item(self):
        details = {
            "id": self.lead_id(),
            "Created_By": self.choice([{"name": "Desk"}, "x", None]),
        }
        if self.random() < 0.6:
            return {
                "status": "success",
                "details": self.choice([details] * 5 + [{"id": 17}, None]),
            }
        error_item = {
            "status": self.choice(["error", "SUCCESS", None, True]),
            "code": self.choice(["BAD_VALUE", "", None, 4]),
            "message": self.choice(["no", "", None]),
            "details": self.choice([{"api_name": "Email"}, {}, []]),
        }
        return self.choice(
            [error_item] * 5 + [None, 3, '{"status":"success"}', {"Status": "success"}]
        )

    def answer(self, items: int) -> dict:
        return {
            "sent_at": self.instant(),
            "http_status": self.choice([201] * 14 + [None, 200, 207, 429, 499, 500]),
            "body": self.body("data", [self.item() for _ in range(items)]),
        }

    def batch_answer(self) -> dict:
        upload_id = self.mostly_first(self.upload_ids)
        batch_no = (
            self.randrange(4)
            if upload_id == self.upload_ids[0]
            else self.choice([0, 0, 1])
        )
        response = self.answer(items=self.choice([9, 100, 101]))
        return {"upload_id": upload_id, "batch_no": batch_no} | response

    def lead_answer(self) -> dict:
        record_id = self.mostly_first([*self.record_ids[:600], 10**6])
        return {"record_id": record_id} | self.answer(self.choice([1, 1, 1, 2]))

    def lookup(self) -> dict:
        owner = {
            "name": self.dirty(self.choice(["Ann", "ANN", "Bo"])),
            "id": self.dirty("11"),
        }
        return {
            "lead_id": self.lead_id(),
            "fetched_at": self.instant(),
            "owner": self.choice([owner, owner, owner, None]),
            "first_name": self.dirty("Ravi"),
            "last_name": self.dirty("Rao"),
        }

    def posted_lead(self):
        lead = {
            "Lead_Name": self.dirty('Zoë "Z"'),
            "Email": self.email(),
            "Phone": self.choice([self.mobile(), 1035776889]),
            "Lead_Source": self.dirty(self.choice(["Web", "WEB", "Fair"])),
            "company": "wrong case",
        }
        return self.choice([lead] * 8 + [None, "text", [lead], {}])

    def request(self) -> dict:
        leads = [
            self.posted_lead() for _ in range(self.choice([1, 1, 2, 3, 5, 8, 205]))
        ]
        return {"received_at": self.instant(), "body": self.body("leads", leads)}
