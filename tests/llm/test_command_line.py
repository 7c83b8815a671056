from kentro.llm.__main__ import main
from kentro.llm.warc import format_record, parse_record, read_warc
from tests.llm.samples import read_texts


def test_job_writes_result_and_files_and_refuses_to_overwrite(
    spark, small_dir, tmp_path, capsys
):
    arguments = ["stored_token_ids", "--data", small_dir, "--output", f"{tmp_path}/out"]
    assert main(arguments) == 0
    assert spark.read.parquet(f"{tmp_path}/out/result").count() == len(
        read_texts(small_dir)
    )
    assert list(tmp_path.glob("out/files/data/*.arrow"))
    assert main(arguments) == 1 and "already exists" in capsys.readouterr().err


def test_builds_derivatives_from_warc_files(spark, tmp_path):
    # Synthetic WARC response record.
    headers = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:example:1>")]
    (tmp_path / "in.warc").write_bytes(
        format_record(headers, b"HTTP/1.1 200 OK\r\n\r\n<p>Hello")
    )
    assert (
        main(
            [
                "derivatives",
                "--data",
                f"{tmp_path}/in.warc",
                "--output",
                f"{tmp_path}/o",
            ]
        )
        == 0
    )
    _, text_row = sorted(read_warc(spark, f"{tmp_path}/o/data").collect())
    assert parse_record(text_row.record)[1] == b"Hello"
