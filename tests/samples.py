"""Builders for small test inputs in the formats that chambers publish. All names, hosts and votes are synthetic."""

import json
import zlib
from datetime import date, datetime, timedelta

TITLE = "Resultado de la Votación para la Medida"
MAY_3 = date(2021, 5, 3)


def at(hours=0.0):
    """Return a fetch or load timestamp the given number of hours after the first sitting day ends."""
    return datetime(2021, 5, 4) + timedelta(hours=hours)


def make_sheet(
    measure="P. del S. 0042",
    result="Resultado: Aprobada",
    when="en la votación número 2 del 3 de mayo de 2021",
    header="Senador      Voto",
    ballots=("Acosta, Ana      A favor", "Ortiz, Omar      En contra"),
    ending=("Certifico correcto", "Secretaría"),
):
    lines = [
        "Senado",
        "",
        f" {TITLE}",
        measure,
        "Para crear un registro.",
        result,
        when,
        header,
        *ballots,
        *ending,
    ]
    return "\n".join(lines)


def make_index_row(label="3 de mayo de 2021", href="/votos/a.pdf", number="12"):
    return f'<tr><td><a href="{href}">{label}</a></td><td>{number}</td><td>19</td><td>Ordinaria</td></tr>'


def make_index_page(*rows):
    return f"<table><thead><tr><th>Fecha</th></tr></thead><tbody>{''.join(rows)}</tbody></table>"


def make_event(*parts, row_class="DataGridItemSyle"):
    inner_html = "".join(f"<div>{part}</div>" for part in parts)
    return f'<tr class="{row_class}"><td><div><div><div class="col-12">{inner_html}</div></div></div></td></tr>'


def make_referral(*committees, marker="Comisión(es):", row_class="DataGridItemSyle"):
    names = "<br>".join(f'<span class="smalltxt">{name}</span>' for name in committees)
    return make_event("Referida", marker, names, row_class=row_class)


def make_measure_page(*events, title="Para crear un registro."):
    return f'<p id="titulo">{title}</p><table><tbody>{"".join(events)}</tbody></table>'


def make_bill(identifier, *ids):
    return {
        "identifier": identifier,
        "sources": [{"url": f"https://host.example/medida?rid={rid}"} for rid in ids],
    }


def make_response(*nodes):
    return json.dumps(
        {"data": {f"_{number}": node for number, node in enumerate(nodes, start=1)}}
    )


def shown(text):
    """Return a PDF content stream that renders each line of ``text``."""
    escaped = text.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
    return "".join(f"({line}) Tj T*\n" for line in escaped.split("\n")).encode("cp1252")


def make_pdf(*contents, compress=False):
    """Build a PDF with one page per content stream, stored in reverse so only the page tree gives the page order."""
    page_ids = range(3, 3 + 2 * len(contents), 2)
    objects = {1: b"<< /Type /Catalog /Pages 2 0 R >>"}
    objects[2] = b"<< /Type /Pages /Kids [%s] >>" % b" ".join(
        b"%d 0 R" % object_id for object_id in reversed(page_ids)
    )
    for object_id, content in zip(page_ids, reversed(contents)):
        stream, filters = (
            (zlib.compress(content), b" /Filter /FlateDecode")
            if compress
            else (content, b"")
        )
        objects[object_id] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            object_id + 1
        )
        objects[object_id + 1] = b"<< /Length %d%s >>\nstream\n%s\nendstream" % (
            len(stream),
            filters,
            stream,
        )
    body = b"".join(b"%d 0 obj\n%s\nendobj\n" % item for item in objects.items())
    return b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def make_ballot(
    member, vote, measure_id=1, vote_date=MAY_3, roll_no=1, chamber_id=1, loaded_at=None
):
    return measure_id, vote_date, roll_no, member, vote, chamber_id, loaded_at or at()


def result(
    outcome, measure_id=1, vote_date=MAY_3, roll_no=1, chamber_id=1, loaded_at=None
):
    return measure_id, vote_date, roll_no, outcome, chamber_id, loaded_at or at()
