import io
import os
import zipfile

import pytest

from agroweather.config import DEFAULT_CONFIG
from agroweather.operators import report as rep
from agroweather.operators.readings import clean_readings
from agroweather.operators.weekly import weekly_climate_summary
from agroweather.sources import sinks
from rows import landed_rows
from test_weekly_golden import NINE_READINGS


def test_report_sink_round_trip(spark, tmp_path):
    summary = weekly_climate_summary(clean_readings(landed_rows(spark, NINE_READINGS)))
    labelled = rep.order_columns(rep.label_columns(summary), ["station_id", *rep.DISPLAY_LABELS.values()])
    dictionary = rep.data_dictionary(spark, labelled)
    for fmt in ("parquet", "csv"):
        out = str(tmp_path / fmt)
        sinks.report_sink(labelled, dictionary, out, fmt)
        sinks.report_sink(labelled, dictionary, out, fmt)
        back = sinks.read_table_back(spark, f"{out}/weekly_summary", fmt)
        assert back.count() == summary.count()
        assert "Temperatura mínima (°C)" in back.columns
        assert sinks.read_table_back(spark, f"{out}/dictionary", fmt).count() == len(labelled.columns)


def test_labels_follow_report_order(spark):
    summary = weekly_climate_summary(clean_readings(landed_rows(spark, NINE_READINGS)), [])
    labelled = rep.order_columns(rep.label_columns(summary), list(rep.DISPLAY_LABELS.values()))
    assert labelled.columns == list(rep.DISPLAY_LABELS.values())
    described = rep.with_descriptions(summary, DEFAULT_CONFIG)
    assert "comment" in described.schema["rain_60d_mm"].metadata


def test_chart_series(spark):
    summary = weekly_climate_summary(clean_readings(landed_rows(spark, NINE_READINGS)))
    weekly = rep.series_weekly(summary).collect()
    assert len(weekly) == 6 * 5 and {r.chart for r in weekly} == {"climate", "solar", "frost"}
    assert rep.series_accumulated(summary).count() == 6 * 3


_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(sheet_rows, shared, date1904=False, sheets=("Datos", "Notas")) -> bytes:
    """A minimal .xlsx: ``sheet_rows`` is the first sheet's XML rows."""
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    names = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
    rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{_R}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                   for i in range(len(sheets)))
    styles = (f'<styleSheet xmlns="{_MAIN}"><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/>'
              '</numFmts><cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="22"/></cellXfs></styleSheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="{_R}">{pr}<sheets>{names}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="{_MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{_MAIN}"><sheetData>{sheet_rows}</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{_MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>ignored</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


# Header in a different order with an extra column; shared strings 0-8.
SHARED = ["Speed (km/h)", "Fecha", "Temperature (°C)", "Humidity (%)", "Precip. Accum. (mm)",
          "Precip. Rate. (mm/hr)", "Solar Radiation (W/m²)", "UV Index", "12,5 °C"]
HEADER = '<row r="1">' + "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for c, i in zip("ABCDEFGH", range(8))) + "</row>"
ROWS = (
    # Numeric wind, date serial with a custom date style, shared text, inline
    # text, an error cell, a cached formula string, and an omitted rain cell.
    '<row r="2"><c r="A2"><v>4.5</v></c><c r="B2" s="1"><v>44760.5</v></c><c r="C2" t="s"><v>8</v></c>'
    '<c r="D2" t="inlineStr"><is><t xml:space="preserve"> 80 %</t></is></c><c r="E2" t="e"><v>#N/A</v></c>'
    '<c r="G2" t="str"><f>A2*2</f><v>9 W/m²</v></c><c r="H2"><v>3</v></c></row>'
    # Text date, skipped row numbers.
    '<row r="5"><c r="B5" t="inlineStr"><is><t>2022-07-18 12:00:00</t></is></c><c r="F5"><v>2</v></c></row>'
)
