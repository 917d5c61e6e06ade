"""Tests for calling a language model from Spark tasks, using stub clients and synthetic notes and replies."""

import json
import uuid
from pathlib import Path

import pytest

from cohortforge.plans.extraction import models, queries, replies
from cohortforge.plans.extraction.models import LanguageModel
from cohortforge.session import changed_settings
from tests.support import add_rows, assert_same_rows, run_with_crashes


def add_notes(data_dir, **texts):
    add_rows(
        data_dir,
        "raw_clinical_notes",
        [{"note_id": note_id, "note_text": text} for note_id, text in texts.items()],
    )


def site_reply(prompt):
    """Return a Markdown-fenced JSON reply with the full note text as the primary site."""
    return f"```json\n{json.dumps({'primary_site': prompt.removeprefix(models.ABSTRACTION_PROMPT).strip()})}\n```"


def connect_to_echo():
    return site_reply


def make_recording_model(folder: Path, name="recording", **options):
    """Create a stub model that writes a marker file per call, since calls run in separate worker processes."""
    folder.mkdir(exist_ok=True)

    def client(prompt):
        (folder / uuid.uuid4().hex).touch()
        return site_reply(prompt)

    return LanguageModel(name, lambda: client, tasks=2, **options)


def test_prompts_are_deduplicated_and_cached_per_model(
    spark, data_dir, warehouse, tmp_path
):
    calls_dir = tmp_path / "calls"
    add_notes(data_dir, a="lung", b="lung", c="skin {note}", d=None)
    queries.extract_notes_with_model(
        spark, data_dir, warehouse, model=make_recording_model(calls_dir)
    )
    assert len(list(calls_dir.iterdir())) == 2

    add_notes(data_dir, e="colon")
    result = queries.extract_notes_with_model(
        spark, data_dir, warehouse, model=make_recording_model(calls_dir)
    )
    expected = {"a": "lung", "b": "lung", "c": "skin {note}", "d": None, "e": "colon"}
    assert_same_rows(result.select("note_id", "primary_site"), expected.items())
    assert len(list(calls_dir.iterdir())) == 3

    queries.extract_notes_with_model(
        spark, data_dir, warehouse, model=make_recording_model(calls_dir, "another")
    )
    assert len(list(calls_dir.iterdir())) == 6


def test_interrupted_job_reuses_persisted_completions(
    spark, data_dir, warehouse, tmp_path
):
    def run_job():
        model = make_recording_model(tmp_path / "calls", prompts_per_write=10)
        return queries.extract_notes_with_model(spark, data_dir, warehouse, model=model)

    notes = {f"N{i}": f"site {i}" for i in range(30)}
    add_notes(data_dir, **notes)
    run_with_crashes(run_job, restarts=0)
    assert 0 < warehouse.read(models.COMPLETIONS).count() < len(notes)
    assert_same_rows(run_job().select("note_id", "primary_site"), notes.items())
    assert len(list((tmp_path / "calls").iterdir())) == len(notes)


def test_failed_calls_are_retried_then_deferred_to_next_run(spark, data_dir, warehouse):
    def connect():
        seen_prompts = set()

        def client(prompt):
            if prompt.endswith("skin") or prompt not in seen_prompts:
                seen_prompts.add(prompt)
                raise TimeoutError
            return site_reply(prompt)

        return client

    add_notes(data_dir, a="lung", b="skin")
    flaky_model = LanguageModel(
        "m", connect, tasks=1, first_pause_seconds=0, max_failed_share=0.5
    )
    result = queries.extract_notes_with_model(
        spark, data_dir, warehouse, model=flaky_model
    )
    assert_same_rows(result.select("note_id", "is_parsed"), [("a", True), ("b", False)])
    result = queries.extract_notes_with_model(
        spark, data_dir, warehouse, model=LanguageModel("m", connect_to_echo)
    )
    assert_same_rows(result.select("note_id", "is_parsed"), [("a", True), ("b", True)])


def test_high_failure_rate_is_reported_and_leaves_extractions_unchanged(
    spark, data_dir, warehouse
):
    def client(prompt):
        if not prompt.endswith("0"):
            raise TimeoutError
        return "{}"

    add_notes(data_dir, **{f"N{i}": f"site {i}" for i in range(20)})
    queries.extract_notes_with_model(
        spark, data_dir, warehouse, model=LanguageModel("sound", connect_to_echo)
    )
    with pytest.raises(models.ModelError, match="18 of 20"):
        queries.extract_notes_with_model(
            spark,
            data_dir,
            warehouse,
            model=LanguageModel("m", lambda: client, attempts=1),
        )
    assert dict(warehouse.read(models.CALL_REPORT).collect()) == {
        "prompts": 20,
        "sent": 20,
        "failed": 18,
    }
    assert (
        warehouse.read(replies.EXTRACTIONS).filter("primary_site IS NOT NULL").count()
        == 20
    )


def test_prompt_batches_read_disjoint_files(spark, data_dir, tmp_path, monkeypatch):
    batch_files = []
    original_complete = LanguageModel.complete

    def complete_spy(model, batch_df):
        batch_files.append(batch_df.inputFiles())
        return original_complete(model, batch_df)

    monkeypatch.setattr(LanguageModel, "complete", complete_spy)
    add_notes(data_dir, **{f"N{i}": f"site {i}" for i in range(30)})
    queries.extract_notes_with_model(
        spark,
        data_dir,
        model=make_recording_model(tmp_path / "calls", prompts_per_write=10),
    )
    assert len(batch_files) == 3 and all(batch_files)
    assert len(set().union(*batch_files)) == sum(map(len, batch_files))


def test_prompt_requests_every_stored_key():
    assert all(
        f"{key} (string)" in models.ABSTRACTION_PROMPT for key in replies.SCALAR_KEYS
    )
    assert all(
        f"{key} (array of strings)" in models.ABSTRACTION_PROMPT
        for key in replies.LIST_KEYS
    )


def test_service_outage_fails_job(spark, data_dir, warehouse):
    def client(prompt):
        raise ConnectionError

    add_notes(data_dir, a="lung", b="skin", c="colon")
    unavailable_model = LanguageModel(
        "m", lambda: client, tasks=1, attempts=1, max_failures=3
    )
    with pytest.raises(Exception, match="3 prompts in a row"):
        queries.extract_notes_with_model(
            spark, data_dir, warehouse, model=unavailable_model
        )
    assert not warehouse.table(replies.EXTRACTIONS).exists()


def test_default_model_is_loaded_from_spark_conf(spark, data_dir):
    add_notes(data_dir, a="lung")
    with pytest.raises(RuntimeError, match=models.CLIENT_CONFIG_KEY):
        queries.extract_notes_with_model(spark, data_dir)
    with changed_settings(
        spark, {models.CLIENT_CONFIG_KEY: f"{__name__}:connect_to_echo"}
    ):
        assert (
            queries.extract_notes_with_model(spark, data_dir).first().primary_site
            == "lung"
        )


def test_answers_and_sentiment_scores_are_validated(spark, data_dir):
    def client(prompt):
        instruction, note = prompt.split("\n\n")
        answer, sentiment = note.split("|")
        return answer if "Which {side}?" in instruction else sentiment

    add_notes(data_dir, a=" left\n|-0.5\n", b=" |7", c="right|rather good", d=None)
    model = LanguageModel("m", lambda: client)
    result = queries.ask_notes_with_model(
        spark, data_dir, question="Which {side}?", model=model
    )
    expected = [
        ("a", "left", -0.5),
        ("b", None, None),
        ("c", "right", None),
        ("d", None, None),
    ]
    assert_same_rows(result.select("note_id", "answer", "note_sentiment"), expected)


def test_model_extractor_can_replace_rule_based_extractor(spark, data_dir, warehouse):
    add_notes(data_dir, a="lung", b=None)
    add_rows(data_dir, "site_codes", [("lung", "Q11.0")])
    extractor = models.model_extractor(LanguageModel("m", connect_to_echo), warehouse)
    rule_based_df = queries.extract_fields_by_rules(spark, data_dir)
    model_based_df = queries.extract_fields_by_rules(
        spark, data_dir, extractor=extractor
    )
    assert model_based_df.dtypes == rule_based_df.dtypes
    assert_same_rows(model_based_df, rule_based_df)


def test_new_notes_stay_pending_until_reply_arrives_and_are_extracted_once(
    spark, data_dir, warehouse
):
    def run_job():
        appended_df = queries.extract_new_notes_only(spark, data_dir, warehouse)
        report = dict(warehouse.read(replies.NEW_NOTES_REPORT).collect())
        return [row.note_id for row in appended_df.collect()], report["pending_notes"]

    add_notes(data_dir, old="", answered="", waiting="")
    add_rows(data_dir, "note_extractions", [{"note_id": "old", "primary_site": "kept"}])
    add_rows(
        data_dir,
        "model_replies",
        [(note_id, queries.DEFAULT_RUN_TIME, "{}") for note_id in ("old", "answered")],
    )
    assert run_job() == (["answered"], 1)
    assert run_job() == ([], 1)
    add_rows(data_dir, "model_replies", [("waiting", queries.DEFAULT_RUN_TIME, None)])
    assert run_job() == (["waiting"], 0)
    stored_df = warehouse.read(replies.EXTRACTIONS).select("note_id", "primary_site")
    assert_same_rows(
        stored_df, [("old", "kept"), ("answered", None), ("waiting", None)]
    )
