"""Tests for the intermediate storage and shuffle footprint of a load. All rows are synthetic."""

from dataclasses import replace

import pytest

from skyledger.plans.warehouse import model
from skyledger.plans.warehouse.staging import stage_years
from skyledger.scratch import Workspace
from skyledger.sources import folders, tables


def test_parsed_line_positions_use_under_one_byte_per_line(
    spark, warehouse, deliver, monkeypatch
):
    line_count = 100_000
    file_sizes = []
    original_store = Workspace.store

    def store_and_record_sizes(*args):
        stored_df = original_store(*args)
        file_sizes.extend(folders.size(spark, file) for file in stored_df.inputFiles())
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_and_record_sizes)
    delivery = deliver({"2020.csv": "AA000000001,20200601,TMAX,1,,,S,\n" * line_count})
    assert stage_years(warehouse, replace(delivery, multiline=True), [2020]) == {
        2020: line_count
    }
    assert 0 < sum(file_sizes) < line_count
