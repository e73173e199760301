"""Text scoring with a log-bilinear language model trained on the corpus."""

from gaugelake.llm.language_model.corpus import (
    LanguageModel,
    score_texts,
    train_language_model,
)
from gaugelake.llm.language_model.network import NetworkSettings

__all__ = ["LanguageModel", "NetworkSettings", "score_texts", "train_language_model"]
