"""Plain-Python, DOM-based reference implementations of the credit queries, used to validate the Spark jobs."""

import json
import re
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

from tallyhouse.plans.credit.intake import HEADER_FIELDS
from tallyhouse.plans.credit.portfolio import INDUSTRY_CODES, PAYMENT_CODES
from tallyhouse.plans.credit.reports import MARKER, REPEATING, REPORT
from tallyhouse.plans.credit.snapshot import SNAPSHOT_FIELDS, TEXT_FIELDS
from tallyhouse.plans.credit.trade_lines import CODES, HISTORY

AS_OF = date(2025, 1, 1)


class Node:
    """An XML element or attribute with its name, trimmed direct text and fields (attributes, then child elements)."""

    def __init__(self, name, text, fields=(), is_attribute=False):
        self.name = name
        self.text = text.strip(" \t\r\n")
        self.fields = list(fields)
        self.is_attribute = is_attribute

    @classmethod
    def of(cls, element):
        text = "".join(
            n.data
            for n in element.childNodes
            if n.nodeType in (n.TEXT_NODE, n.CDATA_SECTION_NODE)
        )
        attributes = [
            cls(name, value, is_attribute=True)
            for name, value in element.attributes.items()
        ]
        children = [
            cls.of(n) for n in element.childNodes if n.nodeType == n.ELEMENT_NODE
        ]
        return cls(element.tagName, text, attributes + children)

    def at(self, path):
        node = self
        for segment in filter(None, path.split("/")):
            node = node and next(
                (field for field in node.fields if field.name == segment), None
            )
        return node

    def value(self, path):
        node = self.at(path)
        return node.text if node and not node.fields else None

    def every(self, path):
        parent_path, _, name = path.rpartition("/")
        node = self.at(parent_path)
        return [field for field in node.fields if field.name == name] if node else []

    def firsts(self, path=""):
        node = self.at(path)
        return (
            [field for field in node.fields if node.at(field.name) is field]
            if node
            else []
        )


class Upload:
    def __init__(self, row):
        self.id = row.upload_id
        self.lender = row.bucket_name
        self.uploaded_at = row.uploaded_at
        self.doc_name = row.object_key.split("/")[-1].replace(".xml", "")
        self.root = self.report = None
        self.status = self._read(row.xml_text)
        self.lines = self.report.every("TradeLinePartition") if self.report else []

    def _read(self, text):
        if not text:
            self.root = None if text is None else Node("root", "")
            return "no_text"
        while (start := text.find("<OriginalData>")) >= 0 and (
            end := text.find("</OriginalData>", start)
        ) >= 0:
            text = text[:start] + text[end + len("</OriginalData>") :]
        try:
            self.root = Node.of(
                expatbuilder.parseString(
                    f"<root>{text}</root>", namespaces=False
                ).documentElement
            )
        except ExpatError:
            return "malformed"
        if not self.root.at(REPORT):
            return "no_report"
        children = [
            field for field in self.root.at(REPORT).fields if not field.is_attribute
        ]
        names = [child.name for child in children]
        if MARKER not in names:
            return "no_marker"
        self.report = Node(REPORT, "", children[names.index(MARKER) :])
        return "ok"

    @property
    def score(self):
        return parse_bigint(self.report.value("Borrower/CreditScore/riskScore"))

    @property
    def identities(self):
        birth_date = parse_date(self.report.value("Borrower/Birth/date"))
        names = [
            (n.value("Name/first"), n.value("Name/last"))
            for n in self.report.every("Borrower/BorrowerName")
        ]
        return [
            (
                (birth_date, first.lower(), last.lower())
                if birth_date and first and last
                else None
            )
            for first, last in names
        ]


def parse_bigint(text, pattern="[+-]?[0-9]+"):
    return (
        int(text)
        if text and re.fullmatch(pattern, text) and -(2**63) <= int(text) < 2**63
        else None
    )


def parse_non_negative_int(text):
    return parse_bigint(text, "[0-9]+")


def parse_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def to_snake_case(name):
    return re.sub("[A-ZÀ-Þ]", lambda match: f"_{match[0].lower()}", name).lstrip("_")


def count_non_empty(values):
    return Counter(filter(None, values))


def usable(uploads):
    return [upload for upload in uploads if upload.status == "ok"]


def code(line, path):
    return (
        line.value(f"{path}/abbreviation") or line.value(f"{path}/description") or None
    )


def history(line):
    return line.value(f"{HISTORY}/status") or ""


def account_type(line):
    return line.value("accountTypeDescription") or ""


def compute_snapshot_metrics(upload):
    raw_values = {
        to_snake_case(f.name): None if f.fields else f.text
        for f in reversed(upload.root.firsts("Snapshot"))
    }
    metrics = {}
    for name in SNAPSHOT_FIELDS:
        text = raw_values.get(to_snake_case(name))
        normalized_text = str(int(text)) if re.fullmatch("[0-9]+", text or "") else text
        metrics[name] = (
            normalized_text if name in TEXT_FIELDS else parse_non_negative_int(text)
        )
    if metrics["Utilization"] == "0":
        metrics["Utilization"] = "100%"
    total = metrics["TotalAccounts"]
    open_count = metrics["OpenAccounts"]
    ratios = [
        (metrics["totalClosedAccounts"], total),
        (open_count, total),
        (metrics["DerogatoryAccounts"], open_count),
    ]
    return *metrics.values(), *(
        float(round(Fraction(a, b), 2)) if a is not None and b else None
        for a, b in ratios
    )


def profile(upload):
    report = upload.report
    name_parts = [
        report.value(f"Borrower/BorrowerName/Name/{part}")
        for part in ("first", "middle", "last")
    ]
    address_date, birth_date = (
        parse_date(report.value(f"Borrower/{p}"))
        for p in ("BorrowerAddress/dateReported", "Birth/date")
    )
    return (
        report.at("Sources/Source")
        and (report.value("Sources/Source/InquiryDate") or ""),
        " ".join(filter(None, name_parts)) or None,
        address_date and (AS_OF - address_date).days,
        sum(
            not address.is_attribute
            for address in report.every("Borrower/PreviousAddress")
        ),
        birth_date and round((AS_OF - birth_date).days / 365, 2),
    )


def build_employer_map(upload):
    return {
        f"employer_{number}": tuple(
            "Unknown" if e.value(f) is None else e.value(f)
            for f in ("name", "dateUpdated")
        )
        for number, e in enumerate(upload.report.every("Borrower/Employer"), 1)
    }


def factors(upload):
    return count_non_empty(
        factor.value("FactorType")
        for factor in upload.report.every("Borrower/CreditScore/CreditScoreFactor")
    )


def count_message_symbols(upload):
    return count_non_empty(
        message.value("Code/symbol") for message in upload.report.every("Message")
    )


def count_tradeline_values(upload):
    counts = {
        name: count_non_empty(code(line, path) for line in upload.lines)
        for name, path in CODES.items()
    }
    return {"account_type": Counter(map(account_type, upload.lines))} | counts


def months(upload):
    return Counter("".join(map(history, upload.lines)))


def credit_report_documents(uploads):
    latest_by_name = {
        u.doc_name: u
        for u in sorted(usable(uploads), key=lambda u: (u.uploaded_at, u.id))
    }
    for name, u in latest_by_name.items():
        counters = (
            factors(u),
            *count_tradeline_values(u).values(),
            months(u),
            count_message_symbols(u),
        )
        yield name, u.id, *compute_snapshot_metrics(u), *profile(u), build_employer_map(
            u
        ), u.score, *counters


def credit_snapshot_metrics(uploads):
    return [(u.id, *compute_snapshot_metrics(u)) for u in usable(uploads)]


def credit_borrower_profile(uploads):
    return [(u.id, *profile(u)) for u in usable(uploads)]


def credit_employers(uploads):
    return [
        (u.id, key, *details)
        for u in usable(uploads)
        for key, details in build_employer_map(u).items()
    ]


def credit_score_factors(uploads):
    return [
        (u.id, *entry, u.score)
        for u in usable(uploads)
        for entry in (factors(u) or {"": 0}).items()
    ]


def credit_message_counts(uploads):
    return [
        (u.id, *entry)
        for u in usable(uploads)
        for entry in count_message_symbols(u).items()
    ]


def credit_tradeline_counts(uploads):
    for u in usable(uploads):
        yield from (
            (u.id, name, *entry)
            for name, counts in count_tradeline_values(u).items()
            for entry in counts.items()
        )


def credit_pay_history_counts(uploads):
    for u in usable(uploads):
        history_counts = months(u)
        monthly_counts = count_non_empty(
            m.value("status")
            for line in u.lines
            for m in line.every(f"{HISTORY}/MonthlyPayStatus")
        )
        yield from (
            (u.id, c, history_counts[c], monthly_counts[c], total)
            for c, total in (history_counts + monthly_counts).items()
        )


def credit_pay_history_missing(uploads):
    for u in usable(uploads):
        histories = [node for line in u.lines if (node := line.at(HISTORY))]
        structured_count = sum(bool(node.fields) for node in histories)
        yield u.id, len(u.lines), len(u.lines) - len(histories), len(
            histories
        ) - structured_count, structured_count


def credit_tradeline_table(uploads):
    for u in usable(uploads):
        for number, line in enumerate(u.lines, 1):
            yield (
                *(
                    u.id,
                    number,
                    u.uploaded_at.date().replace(day=1),
                    account_type(line) or None,
                ),
                line.value("Tradeline/creditorName") or None,
                parse_bigint(line.value("Tradeline/currentBalance")),
                *(code(line, path) for path in CODES.values()),
                history(line) or None,
            )


def credit_snapshot_reconciliation(uploads):
    for u in usable(uploads):
        states = Counter(
            (line.value("Tradeline/OpenClosed/abbreviation") or "").lower()
            for line in u.lines
        )
        counts = {
            "TotalAccounts": len(u.lines),
            "OpenAccounts": states["open"],
            "totalClosedAccounts": states["closed"],
        }
        for name, actual in counts.items():
            if (
                reported := parse_non_negative_int(u.root.value(f"Snapshot/{name}"))
            ) != actual:
                yield u.id, to_snake_case(name), reported, actual


def credit_snapshot_values(uploads):
    for u in usable(uploads):
        for field in u.root.firsts("Snapshot"):
            number = parse_non_negative_int(field.text)
            typed_values = (None, field.text) if number is None else (number, None)
            if not field.fields:
                is_zero_utilization = field.name == "Utilization" and number == 0
                yield u.id, field.name, to_snake_case(field.name), *(
                    (None, "100%") if is_zero_utilization else typed_values
                )


def credit_prefix_groups(uploads):
    for u in usable(uploads):
        for parent, name in (
            (u.report, "Borrower"),
            (u.report, "Sources"),
            (u.root, "Snapshot"),
        ):
            yield u.id, name, sorted(
                (f.name, None if f.fields else f.text) for f in parent.firsts(name)
            )


def credit_report_flatten(uploads):
    def describe_field(parent, field):
        if field.name in REPEATING:
            return "list", len(parent.every(field.name)), None
        return ("object", 1, None) if field.fields else ("text", 1, field.text)

    for u in usable(uploads):
        for child in u.report.firsts():
            if (
                child.name in (MARKER, "TradeLinePartition", "Message")
                or not child.fields
            ):
                yield u.id, child.name, *describe_field(u.report, child)
            else:
                yield from (
                    (u.id, f"{child.name}_{field.name}", *describe_field(child, field))
                    for field in child.firsts()
                )


def credit_xml_to_json(uploads):
    def to_json_value(node):
        if not node.fields:
            return node.text if node.is_attribute else node.text or None
        result = {"#text": node.text} if node.text else {}
        for field in node.fields:
            occurrences = [f for f in node.every(field.name) if not f.is_attribute]
            is_list = not field.is_attribute and (
                len(occurrences) > 1 or field.name in REPEATING
            )
            if field.is_attribute or field is occurrences[0]:
                result[field.name] = (
                    list(map(to_json_value, occurrences))
                    if is_list
                    else to_json_value(field)
                )
        return result

    options = {"sort_keys": True, "ensure_ascii": False, "separators": (",", ":")}
    return [
        (u.id, json.dumps({"root": to_json_value(u.root)}, **options))
        for u in uploads
        if u.root
    ]


def credit_xml_path_profile(uploads):
    leaves_by_path = defaultdict(list)

    def visit(upload, node, path):
        if not node.fields:
            leaves_by_path[path].append((upload, node.text))
        for field in node.fields:
            visit(upload, field, f"{path}/{field.name}")

    for u in uploads:
        for child in u.root.fields if u.root else ():
            visit(u, child, child.name)
    for path, leaves in leaves_by_path.items():
        files, texts = {u for u, _ in leaves}, [text for _, text in leaves]
        yield path, len(leaves), len(files), texts.count(""), max(map(len, texts)), min(
            u.uploaded_at for u in files
        )


def credit_code_descriptions(uploads):
    upload_ids_by_code = defaultdict(list)
    for u in usable(uploads):
        for line in u.lines:
            upload_ids_by_code[
                "industry", line.value("Tradeline/IndustryCode/abbreviation")
            ].append(u.id)
            for status in history(line):
                upload_ids_by_code["payment", status].append(u.id)
    lookups = {"industry": INDUSTRY_CODES, "payment": PAYMENT_CODES}
    return [
        (kind, c, lookups[kind].get(c), len(ids), len(set(ids)))
        for (kind, c), ids in upload_ids_by_code.items()
        if c
    ]


def credit_portfolio_by_score(uploads):
    groups = defaultdict(list)
    for u in usable(uploads):
        for line in u.lines if u.score is not None else ():
            groups[u.score // 50 * 50, account_type(line)].append((u.id, line))
    for key, group in groups.items():
        late_count = sum(
            history(line).startswith(tuple("12345789")) for _, line in group
        )
        balance = sum(
            parse_bigint(line.value("Tradeline/currentBalance")) or 0
            for _, line in group
        )
        yield *key, len({upload_id for upload_id, _ in group}), len(
            group
        ), late_count, late_count / len(group), balance


def credit_status_transitions(uploads):
    transition_counts = Counter()
    outgoing_counts = Counter()
    for line in (line for u in usable(uploads) for line in u.lines):
        for to_status, from_status in zip(history(line), history(line)[1:]):
            transition_counts[account_type(line), from_status, to_status] += 1
            outgoing_counts[account_type(line), from_status] += 1
    return [
        (*key, count, count / outgoing_counts[key[:2]])
        for key, count in transition_counts.items()
    ]


def credit_score_changes(uploads):
    uploads_by_borrower = defaultdict(list)
    for u in sorted(usable(uploads), key=lambda u: (u.uploaded_at, u.id)):
        if u.score is not None and u.identities and u.identities[0]:
            previous = uploads_by_borrower[u.identities[0]]
            changes = [
                (
                    p.id,
                    u.score - p.score,
                    (u.uploaded_at.date() - p.uploaded_at.date()).days,
                )
                for p in previous
            ]
            yield u.id, len(previous) + 1, u.score, *(
                changes[-1] if previous else [None] * 3
            )
            previous.append(u)


def credit_borrower_linkage(uploads):
    components = []
    for u in usable(uploads):
        upload_ids, identities = {u.id}, set(filter(None, u.identities))
        for component in [
            component for component in components if component[1] & identities
        ]:
            components.remove(component)
            upload_ids, identities = (
                upload_ids | component[0],
                identities | component[1],
            )
        components.append((upload_ids, identities))
    return [
        (upload_id, min(upload_ids), len(upload_ids))
        for upload_ids, _ in components
        for upload_id in upload_ids
    ]


def credit_report_headers(uploads):
    return [(u.id, *map(u.report.value, HEADER_FIELDS)) for u in usable(uploads)]


def credit_lender_quality(uploads):
    groups = defaultdict(list)
    for u in uploads:
        groups[u.lender, u.uploaded_at.date().replace(day=1)].append(u)
    for key, group in groups.items():
        status_counts = Counter(u.status for u in group)
        counts = [
            status_counts[status]
            for status in (
                "ok",
                "no_text",
                "bad_encoding",
                "malformed",
                "no_report",
                "no_marker",
            )
        ]
        yield *key, len(group), *counts, status_counts["ok"] - len(
            {u.doc_name for u in usable(group)}
        )


def upload_receipts(uploads):
    for u in uploads:
        yield u.id, u.doc_name, bool(u.report), *(
            (u.score, profile(u)[1], len(u.lines)) if u.report else [None] * 3
        )
