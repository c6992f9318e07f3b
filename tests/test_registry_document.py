"""Registry documents as saved by common JSON writers, and strict epochs."""

import json

import pytest

from stakelens.sources import registry

# Made-up registry elements.
ELEMENTS = [{"index": str(i), "validator": {"pubkey": f"0x{i}", "activation_epoch": str(i)}} for i in range(5)]


@pytest.mark.parametrize("style", [{}, {"separators": (",", ":")}, {"indent": 2}])
@pytest.mark.parametrize("wrapped", [True, False])
def test_any_formatting_gives_the_same_rows(spark, tmp_path, style, wrapped):
    path = tmp_path / "registry.json"
    path.write_text(json.dumps({"data": ELEMENTS} if wrapped else ELEMENTS, **style))
    rows = registry.load_document(spark, str(path)).orderBy("pos").collect()
    assert [(row.pos, json.loads(row.record)) for row in rows] == list(enumerate(ELEMENTS))


def test_malformed_piece_fails(spark, tmp_path):
    path = tmp_path / "registry.json"
    path.write_text('[{"index":"1"},{"index":"2"}, {"index":"3"}]')
    with pytest.raises(Exception, match="not one JSON object"):
        registry.load_document(spark, str(path)).collect()


def test_bad_epoch_fails_whatever_is_read(spark):
    rows = registry.validators(spark.createDataFrame(
        [(0, '{"activation_epoch": "1"}'), (1, '{"activation_epoch": null, "withdrawal_credentials": null}')], "pos long, record string"))
    for read in (rows.select("pos"), rows.where("entity_id is not null"), rows.groupBy().count()):
        with pytest.raises(Exception, match="non-numeric epoch"):
            read.collect()
