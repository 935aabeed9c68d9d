"""Per-sequence state function of the streaming consecutive de-duplication.

Kept free of imports from this package so that it is shipped to executors by
value and runs there without the package installed.
"""

# Latest readings of a sequence that its state remembers.
REMEMBERED = 1000


def decide_changed_indexes(key, frames, state):
    """Decide which readings differ in their kWh index from the one before them in offset order.

    The state holds the latest readings of the sequence. A reading that arrives behind
    later ones takes its place among them, and the decision on its successor is made
    again. Returns new readings that are kept and readings whose decision changed, with
    the offset each was compared with (-1 for none): the decision against the greatest
    one counts. Copies are skipped, as are readings that arrive behind all that the state
    remembers of a longer sequence.
    """
    import numpy as np
    import pandas as pd

    def changed(values):
        same = (values[1:] == values[:-1]) | (np.isnan(values[1:]) & np.isnan(values[:-1]))
        return np.concatenate(([True], ~same))[: len(values)]

    batch = pd.concat(list(frames), ignore_index=True).drop_duplicates("offset")
    offsets, values, times, cut = state.get if state.exists else ([], [], [], False)
    offsets, values, times = np.array(offsets, np.int64), np.array(values, float), np.array(times, np.int64)
    batch = batch[~batch["offset"].isin(offsets) & (batch["offset"] > (offsets[0] if cut else -1))]
    if batch.empty:
        return
    before = pd.Series(changed(values), offsets)
    topic, partition = batch["topic"].iloc[0], batch["partition"].iloc[0]
    offsets = np.concatenate((offsets, batch["offset"].to_numpy(np.int64)))
    order = np.argsort(offsets)
    offsets = offsets[order]
    values = np.concatenate((values, batch["current_summ_delivered"].to_numpy(float)))[order]
    times = np.concatenate((times, batch["ts"].to_numpy("datetime64[us]").astype(np.int64)))[order]
    kept = changed(values)
    earlier = before.reindex(offsets, fill_value=False).to_numpy(bool)
    told = np.flatnonzero(kept != earlier)
    yield pd.DataFrame({
        "partition": partition, "offset": offsets[told], "meter": key[0], "ts": pd.to_datetime(times[told], unit="us"),
        "current_summ_delivered": values[told], "topic": topic,
        "compared_with": np.concatenate(([-1], offsets[:-1]))[told], "kept": kept[told],
    })
    last = slice(-REMEMBERED, None)
    state.update((offsets[last].tolist(), values[last].tolist(), times[last].tolist(), bool(cut or len(offsets) > REMEMBERED)))
