"""Generate small random tables dense in edge cases. All values, including malformed ones, are synthetic.

Columns have low cardinality, so ties, nulls and duplicates occur in all combinations. Each table
is skewed, with one hot key holding about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import MOVEMENT_FILE, REFRESH_FILE, build_fixed_width_record

START = datetime(2024, 3, 28)
NUM_INVOICES = 500
VINS = [f"QTESTVEHICLE{number:05d}" for number in range(150)]
BAD_VINS = [
    None,
    "TBA",
    " ",
    VINS[1].lower(),
    VINS[2][1:],
    VINS[3] + "X",
    f" {VINS[4]}",
    "QTEST-VEHICLE00005",
]
BAD_VINS += [
    "QTESTVEHICLÉ00006",
    VINS[7] + "\n",
    "QTESTVEHICLE 0008",
    "QTESTVEHICLE0000🚗",
]
SPECIAL_CHAR_STRINGS = [
    'say "hi"',
    "a,b",
    "back\\slash",
    '\\"',
    "two\nlines",
    "cr\rlf\r\n",
]
SPECIAL_CHAR_STRINGS += [" padded ", "tab\t", "电动🚗", "～", "#1", '"']
AMOUNTS = [
    None,
    "0",
    "0.05",
    "0.5",
    "5",
    "12.34",
    "100",
    "100",
    "1.005",
    "999999999999999.99",
    "-12",
    "-0.05",
]
DATES = [
    "2024-01-05",
    "2024-03-31",
    "2024-04-02",
    "2024-05-02",
    "2024-06-01",
    "2024-07-09",
]
BAD_DATES = [None, "2024-02-30", "0000-01-01", "0001-01-01", "1582-10-10"]
BAD_DATES += ["2024-1-5", "05/01/2024", "2024-04-02T10:00:00"]
STATUSES = [None, "N", "Sent", "Paid", "Error", "Manual", "Hold", "paid"]


class _TableGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def mostly(self, default, *alternatives, chance=0.85):
        return default if self.random() < chance else self.choice(alternatives)

    def hot(self, hot_value, other_value):
        return hot_value if self.random() < 1 / 3 else other_value

    def money(self, values=AMOUNTS):
        text = self.choice(values)
        return None if text is None else Decimal(text)

    def time(self, step=timedelta(hours=1), num_steps=12):
        timestamp = START + step * self.randrange(num_steps)
        return self.mostly(timestamp, None, timestamp + timedelta(microseconds=1))

    def with_repeats(self, rows):
        return (
            rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 5)
        )

    def vehicle(self):
        hot_key = {"vin": VINS[0], "country": "FR"}
        random_key = {
            "vin": self.mostly(self.choice(VINS), None, "q", "TBA"),
            "country": self.mostly(
                "FR", "UK", "IT", "US", "ZZ", "fr", None, chance=0.5
            ),
        }
        return self.hot(hot_key, random_key) | {
            "unit": self.mostly(f"U{self.randrange(2000)}", None, "L1"),
            "license": self.mostly(
                f"L{self.randrange(2000)}", "99", "99", "A-1", None, chance=0.5
            ),
            "status_code": self.pick("I", "I", "D", "A", "i", None),
            "area_num": self.mostly("10000", "20000", None),
            "model": self.pick("VAN", "电动🚗", "～", None),
            "mdl_code": self.pick("M1", "M2", None),
        }

    def feed_runs(self):
        file_names = (
            [MOVEMENT_FILE] * 6
            + [REFRESH_FILE] * 3
            + ["ÉLEET_UNITS_FEE🚗_01", "SHORT", None]
        )
        self.shuffle(file_names)
        return [
            {
                "run_id": run_id,
                "file_name": file_name,
                "object_number": "IN-1",
                "invoked_by": self.pick("clerk", None),
                "received_at": START + timedelta(hours=18 * self.randrange(7)),
            }
            for run_id, file_name in enumerate(file_names, 1)
        ]

    def lookup_values(self):
        entries = [
            ("FR", "1"),
            ("UK", "2"),
            ("UK", "2"),
            ("US", "3"),
            ("IT", None),
            (None, "4"),
            ("fr", "5"),
        ]
        rows = [
            {"lookup_type": "FLEET_LOAD_ORG_ID", "lookup_code": code, "meaning": org}
            for code, org in entries
        ]
        return [
            *rows,
            {"lookup_type": "OTHER", "lookup_code": "ZZ", "meaning": "6"},
            {"lookup_code": "FR"},
        ]

    def vehicle_feed(self):
        for record_id in range(900):
            run_id = self.hot(1, self.mostly(self.randint(2, 12), None, 99))
            dates = ["20240229", "00000000", None, "00010101", "15821010", "99991231"]
            if run_id in (11, 12, 99, None):
                dates += [
                    "20230229",
                    "00000101",
                    "2024011",
                    "２０２４０１０１",
                    "2024-1-1",
                    "+2024011",
                    "2024010\n",
                ]
            text = build_fixed_width_record(
                **self.vehicle(),
                mileage=self.mostly(
                    f"{self.randrange(5):07d}", "7", "12 3", "-5", "٣", "1\t", None
                ),
                cv_indicator=self.pick("C", "V", "c", None),
                delivery_date=self.choice(dates),
                service_date=self.choice(dates),
            )
            corrupt = [
                None,
                " " * 122,
                text[:45],
                text + "x" * 50,
                "\t" + text[1:],
                text[:47] + "\r\n" + text[49:],
            ]
            yield {
                "record_id": record_id,
                "run_id": run_id,
                "vehicle_record": self.mostly(text, *corrupt, chance=0.9),
            }

    def vehicle_master(self):
        def make_row():
            return self.vehicle() | {
                "run_id": self.hot(1, self.mostly(self.randint(2, 6), None, 99)),
                "delivery_date": self.pick(date(2023, 1, 1), None),
                "record_status": self.mostly(None, "X", "x"),
                "data_retention_flag": self.mostly(None, "Y", "N"),
                "creation_date": self.time(timedelta(hours=18), 4),
            }

        hot_row = make_row() | {
            "vin": VINS[0],
            "country": "FR",
            "license": "99",
            "run_id": 1,
        }
        return self.with_repeats([hot_row] + [make_row() for _ in range(500)])

    def value_changes(self):
        def make_row():
            vehicle = self.vehicle()
            value = f"{vehicle['vin']}-{vehicle['license']}"
            return {
                "batch_id": self.mostly(1, 2, None, chance=0.7),
                "vs_value": self.hot(
                    "-99", self.mostly(value, None, *SPECIAL_CHAR_STRINGS)
                ),
                "country": vehicle["country"],
                "action": self.pick("I", "I", "I", "D", "i", None),
                "status": self.mostly("N", "E", None),
                "creation_date": self.time(timedelta(days=-3)),
            }

        return self.with_repeats([make_row() for _ in range(900)])

    def retention_list(self):
        return self.with_repeats([self.vehicle() for _ in range(900)])

    def invoice(self, invoice_id):
        return {
            "invoice_id": invoice_id,
            "invoice_number": self.hot(
                "INV-1",
                self.mostly(
                    f"inv {self.randrange(90)}", None, "--", *SPECIAL_CHAR_STRINGS
                ),
            ),
            "vin": self.hot(
                VINS[0], self.mostly(self.choice(VINS), *BAD_VINS, chance=0.75)
            ),
            "vendor_id": self.mostly(
                self.hot(1, self.randrange(30)), None, chance=0.95
            ),
            "vendor_name": self.choice(SPECIAL_CHAR_STRINGS),
            "org_id": self.pick(1, 2, None),
            "dealer_invoice_amt": self.money(),
            "invoice_date": self.mostly(self.choice(DATES), *BAD_DATES),
            "inv_type": self.mostly("STANDARD", "🚗" * 25, "x" * 26, None, chance=0.9),
            "plate_number": self.mostly(
                self.pick("99", "A-1", None), "p" * 41, chance=0.97
            ),
            "region": self.mostly("EU", "eu", "Süd/Ost 100%='\\", None),
            "run_id": self.mostly("7", "007", "tok/en", "1" * 19, None),
            "creation_date": self.time(),
        }

    def invoice_headers(self):
        for invoice_id in range(NUM_INVOICES):
            row = self.invoice(invoice_id) | {
                "payment": self.pick("Y", "Y", "N", "N", "P", "y", None),
                "check_date": self.mostly(self.choice(DATES), *BAD_DATES),
                "service_vehicle_tax_amt": self.money(),
                "fact_invoice_rebate_amt": self.money(),
                "segment1": self.mostly("200", "s" * 31, chance=0.97),
                "attribute1": self.mostly(None, *SPECIAL_CHAR_STRINGS),
            }
            yield (
                row | {"run_id": "7", "region": "EU", "creation_date": START}
                if invoice_id == 0
                else row
            )

    def line(self, invoice_id):
        return {
            "invoice_id": invoice_id,
            "run_id": self.mostly("7", "6", "007", "tok/en", None),
            "line_number": self.mostly(
                self.randrange(40 if invoice_id == 0 else 3), None
            ),
            "po_distribution_id": self.pick(1, 2, None, None),
            "ccid": self.pick(1, 2, None),
            "amount": self.money(),
            "discount": self.money([None, "-1", "-0.25"]),
            "line_type": self.mostly("ITEM", "FREIGHT", "TAX", "TAX", None, chance=0.7),
            "org_id": self.mostly(1, 2, None, chance=0.96),
            "segment1": self.mostly("10", "20", None, chance=0.96),
            "conv_po_num": self.mostly(
                "XXPO1", "XXPO2", "XX", "00001", None, None, "c" * 21
            ),
            "po_header_id": self.mostly(
                self.hot(1, 0) if invoice_id == 0 else invoice_id,
                self.randrange(600),
                None,
            ),
            "po_segment1": self.mostly("PO1", "PO2", "00009", None, None),
            "cancel_flag": self.mostly(None, "Y", "y"),
            "interface_source_code": self.pick(
                "ARIBA", "Ariba", "ARIBA ", "arıba", None, None
            ),
            "lookup_code": self.mostly("11111", "22222", "00000", None, chance=0.7),
            "tag": self.mostly(
                self.pick("BO", "DT", "IC", "MC2", "LT"),
                "bo",
                "DT ",
                None,
                "UNKNOWN",
                chance=0.96,
            ),
            "creation_date": self.time(),
            "created_by": self.pick(1, 2),
        }

    def invoice_lines(self):
        ids = [0] + [
            self.hot(
                0, self.mostly(self.randrange(NUM_INVOICES + 20), None, chance=0.98)
            )
            for _ in range(1900)
        ]
        rows = [self.line(invoice_id) for invoice_id in ids]
        restaged = [
            row | {"run_id": self.pick("6", "7"), "created_by": 3}
            for row in self.choices(rows, k=200)
        ]
        return self.with_repeats(rows + restaged)

    def extract_state(self):
        for invoice_id in self.sample(range(1, NUM_INVOICES + 50), 380):
            yield self.invoice(invoice_id) | {
                "sent_status": self.pick(*STATUSES, "Sent", "Error"),
                "inv_status_code": self.pick("A", "P", None),
                "payment_flag": self.pick("Y", "N", None),
                "po_number": self.mostly("OLD", "0000X", None),
                "area_number": self.mostly("33333", "00000", None),
                "error_flag": self.pick("N", "N", "Y", "?", None),
                "error_desc": self.pick("Old text. ", None),
                **{bucket: self.money() for bucket in ("bo", "dt", "ic")},
            }

    def invoice_backlog(self):
        def make_row():
            return self.invoice(None) | {
                "load_status": self.pick("N", "E", "e", None),
                "creation_date": self.time(timedelta(minutes=30), 400),
            }

        long_number_rows = [
            make_row() | {"invoice_number": f"{number:090d}", "run_id": "7"}
            for number in range(90)
        ]
        return self.with_repeats(
            [make_row() | {"run_id": "7"}]
            + [make_row() for _ in range(2200)]
            + long_number_rows
        )

    def payment_updates(self):
        def make_row():
            return {
                "invoice_id": self.hot(0, self.randrange(NUM_INVOICES + 80)),
                "payment": self.pick("Y", "Y", "P", "N", "y", None),
                "check_date": self.pick(*DATES, None),
                "staged_at": self.time(),
            }

        return self.with_repeats([make_row() for _ in range(3000)])


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    names = """feed_runs lookup_values vehicle_feed vehicle_master value_changes retention_list
               invoice_headers invoice_lines extract_state invoice_backlog payment_updates"""
    generator = _TableGenerator(seed)
    return {name: list(getattr(generator, name)()) for name in names.split()}
