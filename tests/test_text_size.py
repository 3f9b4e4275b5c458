"""Tests for the on-disk size of exported text files."""

import pytest

from stagebook.plans import queries


@pytest.mark.parametrize("text_format", ["csv", "json"])
def test_default_export_is_under_one_third_of_uncompressed_size(
    spark, sample_dir, tmp_path, text_format
):
    def measure_export_size(dir_name, **options):
        queries.export_text_files(
            spark,
            sample_dir,
            target=str(tmp_path / dir_name),
            text_format=text_format,
            **options
        )
        return sum(
            file.stat().st_size for file in (tmp_path / dir_name).rglob("part-*")
        )

    assert (
        0
        < 3 * measure_export_size("default")
        < measure_export_size("plain", compression="none")
    )
