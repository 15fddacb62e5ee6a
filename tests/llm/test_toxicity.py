"""The classifier chain's folds."""

import numpy as np

from ledgerline.llm import toxicity


def test_copies_share_a_fold(monkeypatch):
    """No model that predicts a text for the next link has been fitted on a copy of it."""
    texts, fitted, fit = np.repeat(np.arange(20), 7), [], toxicity.fit_link
    monkeypatch.setattr(toxicity, "fit_link", lambda h, o, e, label, rows: fitted.append(rows) or fit(h, o, e, label, rows))
    labels = np.column_stack([texts % 2, texts % 3 == 0]).astype(int)
    toxicity.fit_chain(texts.astype(np.uint64), np.ones(len(texts), np.int64), labels, texts)
    parts = [rows for rows in fitted if len(rows) < len(texts)]
    assert parts
    for rows in parts:
        assert not set(texts[rows]) & set(np.delete(texts, rows))
