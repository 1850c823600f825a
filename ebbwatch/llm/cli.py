"""Command-line interface for individual corpus operators: `python -m ebbwatch.llm <operator>`."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Generic

from pyspark.sql import DataFrame

from ebbwatch.llm.contamination import find_benchmark_overlap
from ebbwatch.llm.fingerprints import fingerprint_texts
from ebbwatch.llm.mixing import mix_sources
from ebbwatch.llm.near_duplicates import find_near_duplicate_groups
from ebbwatch.llm.personal_data import PersonalDataDetector
from ebbwatch.llm.personal_formats import generate_synthetic_examples
from ebbwatch.llm.quality import QualityModel
from ebbwatch.llm.queries import read_corpus_table
from ebbwatch.llm.repeated_spans import remove_repeated_spans
from ebbwatch.llm.saving import Model, load_model, save_model
from ebbwatch.llm.secret_scan import SecretScanner, build_dictionary
from ebbwatch.llm.toxicity import ToxicityModel
from ebbwatch.llm.url_rules import apply_url_rules
from ebbwatch.session import build_session
from ebbwatch.sources.store import ResultStore

Reader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class ModelOperator(Generic[Model]):
    """A model class (`kind`) and the functions that train it and apply it to documents."""

    kind: type[Model]
    train: Callable[[Reader], Model]
    apply: Callable[[Model, DataFrame], DataFrame]


def _train_toxicity(read: Reader) -> ToxicityModel:
    labels = read("labels")
    train = (
        ToxicityModel.train
        if "grade" in labels.columns
        else ToxicityModel.train_on_flags
    )
    return train(read("documents"), labels)


MODEL_FREE_OPERATORS: dict[str, Callable[[Reader], DataFrame]] = {
    "near-duplicates": lambda read: find_near_duplicate_groups(read("documents")),
    "repeated-spans": lambda read: remove_repeated_spans(read("documents")),
    "fingerprints": lambda read: fingerprint_texts(read("documents")),
    "contamination": lambda read: find_benchmark_overlap(
        read("documents"), read("benchmark")
    ),
    "urls": lambda read: apply_url_rules(read("pages"), read("rules")),
    "mix": lambda read: mix_sources(read("documents"), read("weights")),
}

MODEL_OPERATORS: dict[str, ModelOperator] = {
    "quality": ModelOperator(
        QualityModel,
        lambda read: QualityModel.train(read("documents"), read("labels")),
        lambda model, docs: docs.select("doc_id", model.score().alias("score")),
    ),
    "toxicity": ModelOperator(ToxicityModel, _train_toxicity, ToxicityModel.grade),
    "personal-data": ModelOperator(
        PersonalDataDetector,
        lambda read: PersonalDataDetector.train(
            generate_synthetic_examples(read("documents").sparkSession)
        ),
        PersonalDataDetector.detect,
    ),
    "secrets": ModelOperator(
        SecretScanner,
        lambda read: SecretScanner.train(
            read("findings"), build_dictionary(read("documents"))
        ),
        lambda model, docs: model.scan(
            docs, "path" if "path" in docs.columns else None
        ),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run an operator on the input tables and write the result to a table named after the operator.

    Trained models are saved alongside the result, so they can be reused on unlabelled corpora.
    """
    parser = argparse.ArgumentParser("ebbwatch.llm", description=main.__doc__)
    parser.add_argument("operator", choices=[*MODEL_FREE_OPERATORS, *MODEL_OPERATORS])
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and the other tables",
    )
    parser.add_argument("--output", required=True, help="folder for the results")
    parser.add_argument(
        "--model",
        help="output folder of an earlier run, whose model is used instead of training",
    )
    args = parser.parse_args(argv)
    if args.model and args.operator in MODEL_FREE_OPERATORS:
        parser.error(f"{args.operator} uses no model")

    spark = build_session()
    read = partial(read_corpus_table, spark, args.input)
    store = ResultStore(spark, args.output)
    if args.operator in MODEL_FREE_OPERATORS:
        result = MODEL_FREE_OPERATORS[args.operator](read)
    else:
        operator = MODEL_OPERATORS[args.operator]
        model_name = f"{args.operator}-model"
        if args.model:
            model = load_model(
                ResultStore(spark, args.model), model_name, operator.kind
            )
        else:
            model = operator.train(read)
            save_model(store, model_name, model)
        result = operator.apply(model, read("documents"))
    store.write(args.operator, result).show()
