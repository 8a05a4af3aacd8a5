"""Tests for reading and profiling statement files. All malformed files are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from faturix.operators import statement_files
from faturix.queries import loading
from faturix.runtime.frames import create_local_df
from faturix.sources.folders import unpack_archive
from faturix.sources.statements import (
    MalformedStatementError,
    NoStatementsError,
    StatementFolder,
    read_statements,
)
from tests.support import odd_tables, plain
from tests.support.build import read_archive, make_statement, write_folder
from tests.support.compare import assert_rows

RECORD = "06/01/2025;ANA;0123;Saúde;Farmácia;Única;0;0;1,00"


def make_files_df(spark, contents):
    return create_local_df(
        spark, contents.items(), "arquivo_origem string, conteudo binary"
    )


@pytest.fixture(scope="module")
def noise():
    """Generate fuzzed files with random delimiters, quotes and line endings. Many are malformed."""
    rng = random.Random(3)
    tokens = [
        b";",
        b";",
        b'"',
        b'""',
        b"\n",
        b"\r\n",
        b"\r",
        b" ",
        b"\t",
        b"a",
        b"NA",
        b"\\",
        b"\0",
        "é".encode(),
    ]
    header = b'categoria;"Parcela";x;categoria;descricao\n'
    prefix_options = (
        [b"", b"\xef\xbb\xbf", b"\n \n"],
        [b"", header],
        [b""] * 5 + [b"\xe9"],
    )
    return {
        f"Fatura_{index}.csv": b"".join(
            [
                *map(rng.choice, prefix_options),
                *rng.choices(tokens, k=rng.randrange(25)),
            ]
        )
        for index in range(3_000)
    }


@pytest.mark.parametrize("data", ["larger_dir", "odd_dir", "noise"])
def test_profiles_and_headers_match_reference_parser(spark, request, data):
    source = request.getfixturevalue(data)
    contents = source if data == "noise" else read_archive(source)
    expected_profiles, expected_headers = [], []
    for name, content in contents.items():
        text, encoding = plain.decode(content)
        header, *body = plain.split_records(text)[0] or [[]]
        keys = [field.strip().lower() for field in header]
        missing_count = 9 - len(
            {plain.STANDARD_NAMES[key] for key in keys if key in plain.STANDARD_NAMES}
        )
        row_counts = (
            len(body),
            sum(len(row) < len(header) for row in body),
            sum(len(row) > len(header) for row in body),
        )
        file_metadata = (len(content), encoding, content.startswith(b"\xef\xbb\xbf"))
        expected_profiles.append(
            (
                name,
                plain.is_statement(name),
                *file_metadata,
                len(header),
                missing_count,
                *row_counts,
            )
        )
        if plain.is_statement(name):
            expected_headers += [
                (
                    name,
                    index + 1,
                    header[index],
                    plain.STANDARD_NAMES.get(key, key),
                    key in plain.STANDARD_NAMES,
                )
                for index, key in enumerate(keys)
            ]
    if data == "noise":
        assert_rows(
            statement_files.profile_files(make_files_df(spark, contents)),
            expected_profiles,
        )
        assert_rows(
            statement_files.describe_headers(make_files_df(spark, contents)),
            expected_headers,
        )
    else:
        assert_rows(loading.profile_statement_files(spark, source), expected_profiles)
        assert_rows(loading.normalize_headers(spark, source), expected_headers)


@pytest.mark.parametrize("data", ["larger_dir", "odd_dir"])
def test_read_statement_files_matches_reference_parser(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_rows(
        loading.read_statement_files(spark, data_dir),
        plain.read_folder(read_archive(data_dir)),
    )


def test_parsing_well_formed_fuzzed_files_matches_reference_parser(spark, noise):
    contents = {
        name: content
        for name, content in noise.items()
        if not plain.is_malformed(content)
    }
    assert_rows(
        statement_files.parse_statements(make_files_df(spark, contents)),
        plain.read_folder(contents),
    )


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    folder = write_folder(
        tmp_path / "in [1]",
        {
            "Fatura_a+b c.csv": make_statement(
                '" x; ""y""\n";N/A;5;6',
                header="DESCRICAO ;Categoria;Valor em R$;Valor (em R|",
            ),
            "Fatura_b.csv": make_statement(
                "Café;x", header="Descrição;Nota;Valor em R$", encoding="latin-1"
            ),
            "Fatura_c.csv": make_statement(
                "Café", header="Descrição", encoding="utf-8-sig"
            ),
            "Fatura_d.CSV": b'"never read',
        },
    )
    lines_df = read_statements(spark, folder).select(
        "arquivo_origem", "descricao", "categoria", "valor_brl"
    )
    expected = [
        ("Fatura_a+b c.csv", ' x; "y"\n', None, "5"),
        ("Fatura_b.csv", "Café", None, None),
    ]
    assert_rows(lines_df, [*expected, ("Fatura_c.csv", "Café", None, None)])


def test_preserves_special_characters_in_file_names(spark, tmp_path):
    name_suffixes = ("10:30", "a\\b", "?#*", "%41", "março", "a\nb")
    contents = {
        f"Fatura_{suffix}.csv": make_statement(RECORD) for suffix in name_suffixes
    }
    folder = StatementFolder(spark, write_folder(tmp_path, contents))
    assert_rows(folder.read(folder.names()), plain.read_folder(contents))


def test_subfolders_are_not_read(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "old", tmp_path / "ano=2024"):
        write_folder(folder, {f"Fatura_{folder.name}.csv": make_statement(RECORD)})
    assert_rows(
        read_statements(spark, str(tmp_path)).select("arquivo_origem"),
        [(f"Fatura_{tmp_path.name}.csv",)],
    )


def test_reading_large_files_in_splits_matches_reference_parser(spark, tmp_path, noise):
    rng = random.Random(5)
    contents = {
        f"Fatura_{index} +%.csv": odd_tables.generate_statement_file(rng, 40)
        for index in range(4)
    }
    contents["Fatura_field over many splits.csv"] = make_statement(
        '1;"' + 'a;""\r\n\n' * 400 + '";2', RECORD
    )
    contents["Fatura_stray latin-1.csv"] = make_statement(
        *[RECORD] * 40, encoding="utf-8-sig"
    ) + RECORD.encode("latin-1")
    header = b"categoria;parcela;descricao;cotacao" + b";x" * 30
    contents["Fatura_noise.csv"] = b"\n".join(
        [
            header,
            *(
                body
                for body in list(noise.values())[:300]
                if not plain.is_malformed(header + b"\n" + body)
            ),
        ]
    )
    contents["Fatura_bare return.csv"] = make_statement(*[RECORD] * 9) + b"1;2\r"
    contents["Fatura_small.csv"] = make_statement(RECORD)
    folder = StatementFolder(
        spark, write_folder(tmp_path, contents), whole_file_bytes=300
    )
    assert_rows(folder.read(), plain.read_folder(contents))


@pytest.mark.parametrize("whole_file_bytes", [10, 10_000], ids=["in splits", "whole"])
@pytest.mark.parametrize(
    ("record", "problem"),
    [(f"{RECORD};", "more fields"), ('1;"cut\noff', "never closed")],
)
def test_malformed_file_raises_eagerly_with_file_name(
    spark, tmp_path, whole_file_bytes, record, problem
):
    path = write_folder(
        tmp_path,
        {
            "Fatura_ok.csv": make_statement(RECORD),
            "Fatura_bad.csv": make_statement(RECORD, record),
        },
    )
    with pytest.raises(MalformedStatementError, match=f"Fatura_bad.csv: .*{problem}"):
        StatementFolder(spark, path, whole_file_bytes).read()


def test_raises_when_folder_has_no_statements(spark, tmp_path):
    for folder in (
        write_folder(tmp_path, {"fatura_1.csv": make_statement(RECORD)}),
        str(tmp_path / "absent"),
    ):
        with pytest.raises(NoStatementsError):
            read_statements(spark, folder)


def test_opens_only_selected_files(spark, tmp_path):
    selected = {
        "Fatura_d'a +1.csv": make_statement(RECORD),
        "Fatura_large.csv": make_statement(*[RECORD] * 9),
    }
    excluded = {
        "Fatura_e.csv": b'"cut',
        "Fatura_f and large.csv": b'"cut' + b"x" * 500,
        "Fatura_g.csv": b"",
    }
    folder = StatementFolder(
        spark, write_folder(tmp_path, selected | excluded), whole_file_bytes=300
    )
    assert_rows(folder.names(), [(name,) for name in selected | excluded])
    assert not folder.names().isLocal()

    # Delete the excluded files so that any attempt to open them fails.
    for name in excluded:
        (tmp_path / name).unlink()
    assert_rows(
        folder.read(folder.names().where(F.col("arquivo_origem").isin(*selected))),
        plain.read_folder(selected),
    )


def test_explicit_listing_skips_file_discovery(spark, tmp_path):
    listed_files = {"Fatura_1.csv": make_statement(RECORD)}
    path = write_folder(tmp_path, listed_files | {"Fatura_2.csv": b'"cut'})
    listing_df = create_local_df(
        spark,
        [("Fatura_1.csv", 200), ("notes.txt", 1)],
        "arquivo_origem string, size long",
    )
    assert_rows(
        StatementFolder(spark, path, listing=listing_df).read(),
        plain.read_folder(listed_files),
    )


def test_unpack_archive_preserves_file_bytes(spark, tmp_path, odd_dir):
    contents = read_archive(odd_dir) | {"notes.gz": b"not compressed"}
    folder = tmp_path / "a b%20[c]"
    assert unpack_archive(make_files_df(spark, contents), str(folder)) == len(contents)
    assert {path.name: path.read_bytes() for path in folder.iterdir()} == contents


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="Not a plain file name"):
        unpack_archive(
            make_files_df(spark, {"../Fatura_1.csv": b""}), str(tmp_path / "in")
        )
