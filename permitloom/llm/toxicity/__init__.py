"""Toxicity scoring on deobfuscated text."""

from permitloom.llm.toxicity.character_model import (
    CharacterModel,
    StoredCharacterModel,
    fit_character_model,
)
from permitloom.llm.toxicity.classifier import (
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from permitloom.llm.toxicity.deobfuscation import restore_texts

__all__ = [
    "CharacterModel",
    "StoredCharacterModel",
    "ToxicityModel",
    "fit_character_model",
    "fit_toxicity_model",
    "restore_texts",
    "score_toxicity",
]
