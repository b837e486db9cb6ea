"""Property tests: rendering an event as a log line and parsing it back is the identity."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hitlens.operators import parse

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

octet = st.integers(0, 999).map(str)
ip = st.tuples(octet, octet, octet, octet).map(".".join)
# Printable Latin-1 without whitespace or quotes, as found in request paths.
path_chars = st.sampled_from([chr(c) for c in range(0x21, 0x100) if chr(c) not in '"\x7f' and not (0x7F <= c <= 0xA0)])
event = st.fixed_dictionaries(
    {
        "ip": ip,
        "when": st.datetimes(min_value=datetime(1990, 1, 1), max_value=datetime(2035, 12, 31)),
        "offset": st.integers(-23 * 60 - 59, 23 * 60 + 59),
        "method": st.text(alphabet=st.characters(min_codepoint=65, max_codepoint=122).filter(str.isalpha), min_size=1, max_size=7),
        "path": st.text(alphabet=path_chars, min_size=1, max_size=60).map(lambda p: "/" + p),
        "protocol": st.sampled_from(["HTTP/1.0", "HTTP/1.1", "", "x y"]),
        "status": st.one_of(st.just(None), st.integers(100, 999)),
        "bytes": st.one_of(st.just(None), st.integers(0, 10**12)),
    }
)


def render(e):
    local = e["when"].replace(microsecond=0) + timedelta(minutes=e["offset"])
    sign = "+" if e["offset"] >= 0 else "-"
    off = abs(e["offset"])
    ts = f"{local.day:02d}/{MONTHS[local.month - 1]}/{local.year:04d}:{local:%H:%M:%S} {sign}{off // 60:02d}{off % 60:02d}"
    status = "-" if e["status"] is None else str(e["status"])
    nbytes = "-" if e["bytes"] is None else str(e["bytes"])
    return f'{e["ip"]} - - [{ts}] "{e["method"]} {e["path"]} {e["protocol"]}" {status} {nbytes}'


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=60))
def test_render_then_parse_is_identity(spark, events):
    rows = [(i, "f", bytearray(render(e).encode("latin-1"))) for i, e in enumerate(events)]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line binary")
    got = {r.line_id: r for r in parse.parse_events(df).collect()}
    assert len(got) == len(events)
    for i, e in enumerate(events):
        r = got[i]
        assert r.client_ip == e["ip"] and r.method == e["method"] and r.path == e["path"] and r.protocol == e["protocol"]
        assert r.event_time == e["when"].replace(microsecond=0)
        assert r.status == (e["status"] or 0) and r.bytes == (e["bytes"] or 0)
