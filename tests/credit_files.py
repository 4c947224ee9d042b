"""Small credit report files covering the format's edge cases. All names and figures are synthetic."""

import random
from datetime import datetime, timedelta
from xml.sax.saxutils import escape, quoteattr


def report(body="", snapshot="", before="", marker="<SB168Frozen>false</SB168Frozen>"):
    return f"<TrueLinkCreditReportType>{before}{marker}{body}</TrueLinkCreditReportType>{snapshot}"


def borrower_xml(*names, born="1980-02-29", score="700", more=""):
    names_xml = "".join(
        f'<BorrowerName><Name first="{first}" last="{last}"/></BorrowerName>'
        for first, last in names
    )
    return f'<Borrower>{names_xml}<Birth date="{born}"/>{more}<CreditScore riskScore="{score}"/></Borrower>'


def tradeline_xml(
    history="", codes="", kind='accountTypeDescription="Card"', balance="10"
):
    inner_xml = f'<Tradeline currentBalance="{balance}">{codes}<GrantedTrade>{history}</GrantedTrade></Tradeline>'
    return f"<TradeLinePartition {kind}>{inner_xml}</TradeLinePartition>"


def message(symbol):
    return f'<Message><Code symbol="{symbol}"/></Message>'


UNUSABLE_FILES = [
    None,
    "",
    " ",
    "plain text",
    report()[:-9],
    report("<Note>R & D</Note>"),
    '<?xml version="1.0"?>' + report(),
    report() + "</root><root>",
    report("<OriginalData>never closed"),
    '<Fault code="7">try <b>again</b> later</Fault>',
    report().replace("TrueLink", "Truelink"),
    report(marker=""),
    report(marker="<sb168frozen/><SB168FrozenSince/>"),
    report(marker="<!-- <SB168Frozen/> --><Note><![CDATA[<SB168Frozen/>]]></Note>"),
    report(marker="<Header><SB168Frozen/></Header>"),
    '<TrueLinkCreditReportType SB168Frozen="true"/>',
    report(marker="") + report(),
]

USABLE_FILES = [
    report(),
    report(
        "<Borrower/><Sources/><Message/><TradeLinePartition/><Empty/>", "<Snapshot/>"
    ),
    report(
        "<Borrower>none</Borrower><Sources><Source/></Sources>",
        "<Snapshot>none</Snapshot>",
    ),
    report(
        message("AD") + borrower_xml(("Late", "Comer")),
        before=message("XX")
        + borrower_xml(("Early", "Bird"), score="1")
        + tradeline_xml()
        + "<Header><SB168Frozen/></Header>",
        marker='<SB168Frozen\n north="true"/>',
    ),
    report(message("07") + "<SB168Frozen/>" + message("07") + message("ad")),
    report(message("") + "<Message><Code/></Message>"),
    report(
        f"<OriginalData>\n<raw a=1 & {message('ZZ')}</OriginalData>{message('A')}<OriginalData></OriginalData>"
    ),
    report(borrower_xml(("One", "First")) + borrower_xml(("Two", "Second"), score="2")),
    report(snapshot='<Snapshot TOTALACCOUNTS="9"/><!-- ]]> -->'),
    report('<N a="]]>"/><M><![CDATA[x]]></M>'),
    report(
        borrower_xml(more="<Employer><name><b>Acme</b></name></Employer>"),
        "<Snapshot><Utilization><v>5</v></Utilization></Snapshot>",
    ),
    report(
        snapshot='<Snapshot Total_accounts="9" TotalAccounts="8"><_open_accounts>3</_open_accounts></Snapshot>'
    ),
    report(snapshot='<Snapshot A="1"/><Snapshot A="2" B=""/>'),
    report(
        "<borrower><Birth date='1999-01-01'/></borrower><MESSAGE><Code symbol='NO'/></MESSAGE>"
        "<Borrower><Birth DATE='1950-01-01' Date = \"1951-01-01\"/><CreditScore><RiskScore>1</RiskScore></CreditScore>"
        '<Employer name="NAME = none"><dateUpdated><![CDATA[<NAME> <SB168Frozen/>]]></dateUpdated></Employer>'
        "</Borrower>",
        '<snapshot TotalAccounts="9"/><Snapshot TOTALACCOUNTS="8" openAccounts="3" TotalClosedAccounts="2"/>',
    ),
    report(
        "<Borrower><BorrowerName><Name><first> Zoë </first><first>No</first><middle/><last>O&apos;Hare</last></Name>"
        "</BorrowerName><BorrowerAddress><dateReported>2030-01-01</dateReported></BorrowerAddress><PreviousAddress/>"
        '<Employer/><Employer name=""/><Employer name="A &amp; B" dateUpdated="soon"/><Birth date="2023-02-29"/>'
        '<CreditScore riskScore="+0700"><CreditScoreFactor FactorType="Positive"/></CreditScore></Borrower>'
        '<Sources><Source Bureau="north"/><Source InquiryDate="2024-01-01"/></Sources>'
    ),
    report(
        '<Borrower><BorrowerName/><BorrowerName><Name first="Only" last="Later"/></BorrowerName>'
        '<Birth date="1980-2-3"/>'
        '<CreditScore riskScore="N/A"><CreditScoreFactor/><CreditScoreFactor FactorType=" "/></CreditScore></Borrower>'
    ),
    report(
        borrower_xml(("Min", "Us"), score="-1")
        + tradeline_xml(
            '<PayStatusHistory status="1C 😀c"><MonthlyPayStatus status="C"/></PayStatusHistory>',
            balance="-5",
        )
        + tradeline_xml(
            "<PayStatusHistory><MonthlyPayStatus><status>CC</status></MonthlyPayStatus></PayStatusHistory>",
            kind="",
        )
        + tradeline_xml(
            "<PayStatusHistory/>",
            '<OpenClosed abbreviation="OPEN"/>',
            'accountTypeDescription=""',
            "N/A",
        )
        + tradeline_xml(
            "<PayStatusHistory>CCC</PayStatusHistory>",
            '<IndustryCode abbreviation="" description="Other"/>',
        )
        + tradeline_xml(
            '<PayStatusHistory since="2020"/>',
            '<IndustryCode abbreviation="bc"/><IndustryCode abbreviation="B"/>',
        )
        + tradeline_xml(
            '<TermType description="Fixed"/><PayStatusHistory status=""/>',
            "<OpenClosed>closed</OpenClosed>",
        ),
        '<Snapshot TotalAccounts="006" OpenAccounts="2"/>',
    ),
    report(
        snapshot='<Snapshot TotalAccounts="40" totalClosedAccounts="1" OpenAccounts="3" DerogatoryAccounts="0"/>'
    ),
    report(
        snapshot='<Snapshot total_accounts="4" Open_Accounts="1"><utilization>05</utilization></Snapshot>'
    ),
    report(
        snapshot='<Snapshot TotalAccounts="0" OpenAccounts="0" Utilization="00" LatePaymentPercentage="007"/>'
    ),
    report(
        snapshot='<Snapshot TotalBalances="-120" AvailableCredit="9223372036854775808" '
        'Utilization="0%" AgeOfCredit="٣">'
        "<BNPLAccounts> 2 </BNPLAccounts><Blank/><Nested a='1'/><BNPLAccounts>3</BNPLAccounts><Été>x</Été></Snapshot>"
    ),
    report(
        '<x:Extra x:a="1" b="\\ &quot;q&quot;&#10;">mixed <b>child</b> text<c/><c>2</c></x:Extra>'
    ),
    report(borrower_xml(("Ána", "Alder"), score="610")),
    report(borrower_xml(("Ána", "Cedar"), ("Ána", "Birch"))),
    report(borrower_xml(("ÁNA", "BIRCH"), ("ána", "alder"))),
    report(borrower_xml(("Ana", "Alder"))),
    report(borrower_xml(("Ána", "Alder"), born="unknown")),
    report(borrower_xml(("ÁNA", "ALDER"), score="640")),
]


def make_edge_case_uploads():
    """Return an upload row for each edge-case file, followed by rows that test document name collisions."""
    start = datetime(2024, 3, 10, 2, 30)
    rows = [
        (
            upload_id,
            "lender",
            f"in/file-{upload_id}.xml",
            start + timedelta(days=9 * upload_id),
            text,
        )
        for upload_id, text in enumerate(UNUSABLE_FILES + USABLE_FILES)
    ]
    return rows + [
        (103, "lender", "a/same.xml", start, report(message("1"))),
        (
            101,
            "lender",
            "b/same.xml.xml",
            start + timedelta(microseconds=1),
            report(message("2")),
        ),
        (102, "other", "same", start + timedelta(microseconds=1), report(message("3"))),
        (104, "other", "c/same.xml", start + timedelta(days=1), "<cut"),
        (105, "other", "c/same.XML", start, report(message("4"))),
        (106, "other", "c/.xml", start, report(message("5"))),
    ]


class RandomReportGenerator:
    """Generate random report files for fuzz testing.

    Each field may be missing, repeated or miscased, and may be an attribute or an element. Some files are corrupted.
    """

    VALUES = (
        "",
        " ",
        "0",
        "007",
        "40",
        "+7",
        "-3",
        "9" * 19,
        "N/A",
        "1980-02-29",
        "2023-02-30",
        "Open",
        "BC",
        "C1U",
    )
    AWKWARD_VALUES = (
        "a & b",
        "<x>",
        "É😀",
        "\"q'",
        " pad ",
        "a\nb",
        "x]y",
        'STATUS="1"',
        "a/status b",
        "\\$1",
        "null",
    )
    NOISE = (
        "<!-- <SB168Frozen/> -->",
        "<?note x?>",
        "stray",
        "<OriginalData>a<&</OriginalData>",
        "<New><b/></New>",
    )

    def __init__(self, paths):
        self.rng, self.tree = random.Random(0), {}
        for path in paths:
            subtree = self.tree
            for segment in path.split("/"):
                subtree = subtree.setdefault(segment.rstrip("*"), {})

    def uploads(self, count):
        return [
            (
                n,
                "lender",
                f"{n}.xml",
                datetime(2024, 1, 1) + timedelta(days=n),
                self._file(),
            )
            for n in range(count)
        ]

    def _file(self):
        text = self._content(self.tree)[1]
        if text and self.rng.random() < 0.1:
            pos = self.rng.randrange(len(text))
            return (
                text[:pos]
                + self.rng.choice(["<", "&", "]]>", "\x01"])
                + text[pos + 1 :]
            )
        return text

    def _value(self):
        return self.rng.choice(self.VALUES + self.AWKWARD_VALUES)

    def _text(self):
        value = self._value()
        encodings = [
            f"<![CDATA[{value}]]>",
            f"{escape(value[:1])}<!-- c -->{escape(value[1:])}",
        ]
        return self.rng.choice(
            [*encodings, "".join(f"&#{ord(c)};" for c in value), *[escape(value)] * 5]
        )

    def _content(self, tree):
        attributes = {}
        children = self.rng.choice(
            [[self.rng.choice(self.NOISE)], *[[] for _ in range(8)]]
        )
        for field_name, subtree in tree.items():
            for _ in range(self.rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
                name = self.rng.choice(
                    [
                        field_name.upper(),
                        f"{field_name}X",
                        f"p:{field_name}",
                        *[field_name] * 60,
                    ]
                )
                if subtree or self.rng.random() < 0.5:
                    attrs_xml, inner_xml = (
                        self._content(subtree)
                        if subtree and self.rng.random() < 0.95
                        else ("", self._text())
                    )
                    children.append(
                        f"<{name}{attrs_xml}>{inner_xml}</{name} >"
                        if inner_xml
                        else f"<{name}{attrs_xml}/>"
                    )
                else:
                    attributes[name] = self._value()
        self.rng.shuffle(children)
        return "".join(
            f"\n{name} = {quoteattr(value)}" for name, value in attributes.items()
        ), " ".join(children)
