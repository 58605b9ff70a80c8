"""Run one corpus job: ``python -m tallyvane.llm JOB INPUT_DIR OUTPUT_DIR``."""

from tallyvane.__main__ import main
from tallyvane.llm import (
    alignment,
    chat,
    classifiers,
    near_duplicates,
    packing,
    personal_data,
    sampling,
    search,
    sentence_pieces,
    whitening,
)

JOB_MODULES = [
    classifiers,
    near_duplicates,
    search,
    whitening,
    personal_data,
    sampling,
    packing,
    chat,
    sentence_pieces,
    alignment,
]

if __name__ == "__main__":
    main(modules=JOB_MODULES)
