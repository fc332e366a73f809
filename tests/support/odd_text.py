"""Synthetic strings for the edge-case tables. Many are deliberately malformed."""

EMAILS = [
    "ann@mail.example",
    " Ann+shop@Mail.Example ",
    "ANN+a+b@mail.example",
    "a.nn@mail.example",
    "éva@mail.example",
    "ÉVA+@mail.example",
    "bo@plus+host.example",
    "+tag@mail.example",
    "two@at@mail.example",
    "ann+x@y@mail.example",
    "ann@mail.example\n",
    "\tann@mail.example",
    "nobody@",
    "",
    None,
]

TIME_ZONES = [
    "America/New_York",
    "Europe/Berlin",
    "Asia/Kathmandu",
    "Australia/Lord_Howe",
    "Etc/GMT+5",
    "US/Pacific",
    "europe/berlin",
    "Europe/Berlin ",
    "Unknown/Zone",
    "Japan",
    "+02:00",
    "",
    None,
]

QUERIES = [
    "",
    "?utm_source=Mail&utm_campaign=Spring+Sale",
    "?utm_campaign=spring%20sale&utm_source=mail#top",
    "?utm_source=&utm_source=second",
    "?utm_source&utm_source=after_bare&utm_campaign=",
    "?old_utm_source=no&utm_source=a=b&utm_source=later",
    "?x=1?utm_source=no",
    "?x=?&utm_source=with?mark",
    "#top?utm_source=no",
    "?a=1#b&utm_source=no",
    "&utm_source=no",
    "?UTM_SOURCE=no",
    "?utm_source=F%C3%8ATE&utm_campaign=50%_Off+Now",
    "?utm_source=%2541&utm_campaign=A+%C3",
    "?utm_source=%EF%BF%BD+ok&utm_campaign=%+1",
    "?utm_source=%ED%A0%80&utm_campaign=%C0%80",
    "?note=two\nlines&utm_source=Ж+%F0%9F%98%80&utm_campaign=100%",
]

PROPS = [
    '{"q":"Red  Shoes","hits":3}',
    ' {"q":"\\tred\\r\\nshoes ","hits":0.0} ',
    '{"q":"first","q":"RED SHOES","hits":5,"hits":-0}',
    '{"q":"caf\\u00e9 12\\"","hits":"7"}',
    '{"q":"CAFÉ 12\\"","hits":1e2}',
    '{"q":"gone","q":7}',
    '{"q":"  ","hits":1}',
    '{"q":"no\u00a0break","hits":true}',
    '{"q":"\'quoted\'","hits":null}',
    '{"\\u0071":"escaped key","hits":123456789012345678901234567890}',
    '{"a.b":[1],"A.B":{"x":1,"x":2},"":false,"n":"1","o":"{}","t":"true"}',
    '{"q":"trailing"} x',
    '{"q":"two"},{"q":"objects"}',
    '{"q":"bracket"}]',
    '{"q":"comma",}',
    "{'q':'single'}",
    '{"q":"nan","hits":NaN}',
    '{"q":"zero","hits":01}',
    '{"q":"raw\ttab"}',
    '{"q":"cut',
    '[{"q":"array"}]',
    '"text"',
    "null",
    "{}",
    " ",
    "",
    None,
]

TEXTS = [
    "Plain title",
    "  Ünï-çode__Σοφία 12½ ゾヌ!  ",
    'comma, "quote" and \\backslash\\',
    "line\nfeed\r\nand\rreturn\ttab",
    "😀 \u2028 \x00 \x7f",
    "\ufeffmarked",
    "#comment",
    '""',
    "NULL",
    "null",
    "\\N",
    "---",
    " ",
    "",
]

CSV_LINES = [
    "tracking_no,scanned_at,status,depot,weight_kg,note",
    "T1,2024-03-10 02:30:00, Delivered ,D1,1.5,",
    '" T2 ","2024-02-29 23:59:59",failed,"",000001.250,"gate, ask for ""Bo"""',
    'T3,0001-01-01 00:00:00,collected,,999999.999,"two\r\nlines"',
    "T4,9999-12-31 23:59:59,collected,\tD4\t,,é",
    'T5,2024-03-01 10:00:00,collected,D1,1,"unclosed',
    'T6,2024-03-01 10:00:00,collected,D1,1,in"side',
    'T7,2024-03-01 10:00:00,collected,D1,1, "padded"',
    'T8,2024-03-01 10:00:00,collected,D1,1,"closed"then',
    "T9,2024-03-01 10:00:00,collected,D1,1,,extra",
    "T10,2024-03-01 10:00:00,collected",
    " ,bad,collected,D1,bad,",
    "T11,2024-03-01 10:00:00,,D1,1,",
    "T12,2023-02-29 10:00:00,collected,D1,bad,",
    "T13,2024-03-01 24:00:00,collected,D1,1,",
    "T14,2024-3-1 10:00:00,collected,D1,1,",
    "T15,0000-01-01 10:00:00,collected,D1,1,",
    "T16,,collected,D1,1,",
    "T17,2024-03-01 10:00:00,collected,D1,1.,",
    "T18,2024-03-01 10:00:00,collected,D1,1234567,",
    "T19,2024-03-01 10:00:00,collected,D1,1.2345,",
    "T20,2024-03-01 10:00:00,collected,D1,-1,",
    "T21,2024-03-01 10:00:00,collected,D1,١٢,",
    'T22,2024-03-01 10:00:00,collected,D1,"1\n",',
    ",,,,,",
    " ",
    "",
]

_SCAN_FIELDS = '"tracking_no":" J1 ","status":" In_Transit "'
JSON_LINES = [
    *(
        f'{{{_SCAN_FIELDS},"epoch_ms":5,"scanned_at":"{time}"}}'
        for time in [
            "2024-03-10T02:30:00Z",
            "2024-03-10T08:00:00+05:30",
            "2024-03-09T23:00:00-00:30",
            "2024-03-09T23:00:00+23:59",
            "2024-03-09T23:00:00+24:00",
            "2024-02-30T00:00:00Z",
            "2024-03-01T00:00:00",
            "2024-03-01T00:00:00.5Z",
            "0001-01-01T00:00:00+01:00",
            "9999-12-31T23:59:59-01:00",
            "",
        ]
    ),
    *(
        f'{{"tracking_no":"J2","status":"collected","scanned_at":1,"epoch_ms":{millis}}}'
        for millis in [
            "1710037800123",
            "-1",
            "253402300800000",
            str(2**63 - 1),
            "1.0",
            '"1"',
        ]
    ),
    *(
        f'{{"tracking_no":"J3","status":"{status}","epoch_ms":0,{extra_fields}}}'
        for status, extra_fields in [
            (
                "failed",
                '"depot":{"code":"a","code":" D1 "},"weight_g":-5,"flags":["x","","x"]',
            ),
            ("delivered", '"depot":{"code":7},"weight_g":1e3,"flags":[]'),
            (
                "held",
                '"depot":"{\\"code\\":\\"D1\\"}","weight_g":"5","flags":"[\\"x\\"]"',
            ),
            (
                "lost",
                '"depot":[{"code":"D1"}],"weight_g":9223372036854775808,"flags":["x",1]',
            ),
            ("sorted", '"depot":null,"weight_g":true,"flags":[["x"]]'),
        ]
    ),
    '{"tracking_no":"J4","tracking_no":null,"status":"collected","epoch_ms":0}',
    '{"tracking_no":4,"status":"collected","epoch_ms":0}',
    '{"tracking_no":"J4","status":"  "}',
    '{"tracking_no":"J4","status":"collected"}',
    '{"tracking_no":"J4","status":"collected","epoch_ms":0}}',
    '{"tracking_no":"J4","stat',
    "[]",
    " ",
    "",
]
