"""Format conversations for training, encoding shared prefix turns only once.

Each prefix tree of conversations is flattened into one sequence with its turns in depth-first order. Position ids
increase along the path from the root, and each turn lists its ancestors' token intervals. Restricting attention to
those intervals and the turn's own earlier tokens gives exactly the same result as processing each conversation alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from bidslate.llm.batches import Batches, map_batches, to_object_array
from bidslate.llm.chat_template import ChatTemplate
from bidslate.llm.chat_trees import ENTRY_BYTES, TREE_BYTES, build_prefix_trees
from bidslate.llm.tokenizer import Tokenizer
from bidslate.llm.transducer import PieceTransducer
from bidslate.operators.relational import with_sql_columns

SLICE_SIZE = 2**21

_INTERVAL_TYPE = pa.struct(dict.fromkeys(("start", "end"), pa.int32()))
_OFFSET_FIELDS = ("start", "text_start", "text_end", "end")
_NODE_TYPE = pa.struct(
    {
        **dict.fromkeys((*_OFFSET_FIELDS, "parent", "uses"), pa.int32()),
        "ancestors": pa.list_(_INTERVAL_TYPE),
    }
)
_TREE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int64(),
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(_NODE_TYPE),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "last_node": pa.int32()})
        ),
    }
)
_DECODED_SCHEMA = pa.schema(
    {
        "conv_ids": pa.list_(pa.int64()),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
        "n_tokens": pa.int64(),
        "tree_id": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatFormatter:
    """Converts conversations to and from token trees. A delimiter that is a control token is encoded as its id."""

    tokenizer: Tokenizer
    template: ChatTemplate = ChatTemplate()

    def format(
        self,
        turns: DataFrame,
        tree_bytes: int = TREE_BYTES,
        max_tokens: int | None = None,
    ) -> DataFrame:
        """Encode rows of `conv_id`, `turn`, `role` and `text` as one row per prefix tree of up to about `tree_bytes`.

        `token_ids`, `position_ids` and `loss_mask` have one entry per token. `nodes` has one entry per turn: the start
        and end offsets of the turn and its text, its `parent`, the token intervals of its `ancestors`, and `uses`, the
        number of conversations sharing it, which is its loss weight. `conversations` maps `conv_id` to `last_node`.

        If `max_tokens` is set, trees are split further to fit that context length. A conversation that exceeds the
        limit on its own gets a separate tree, shared only with its duplicates.

        Rows are ordered by `turn` (nulls last), then role and text; duplicate rows are kept as repeated turns. A null
        role or text is treated as empty, and rows with a null id form one conversation. Conversations are never
        truncated or split. Other columns are ignored, and empty input produces empty output.
        """
        if max_tokens is not None and max_tokens < 1:
            raise ValueError("max_tokens must be at least 1")

        def encode_batches(batches: Batches) -> Batches:
            codec = _ChatCodec(self.tokenizer.transducer(), self.tokenizer.control_ids)
            for batch in batches:
                for trees in _slice_by_size(batch, batch["size"].to_numpy()):
                    encoded = _encode_trees(trees, self.template, codec)
                    yield from (
                        _split_oversized_trees(encoded, max_tokens)
                        if max_tokens
                        else [encoded]
                    )

        size_expr = f"aggregate(flatten(branches.turns), 0L, (size, turn) -> size + octet_length(turn.text) + {ENTRY_BYTES})"
        return map_batches(
            with_sql_columns(build_prefix_trees(turns, tree_bytes), size=size_expr),
            encode_batches,
            from_arrow_schema(_TREE_SCHEMA),
        )

    def read_back(self, trees_df: DataFrame) -> DataFrame:
        """Decode trees into one row per conversation, using the tokens that its last turn attends to.

        The output has `conv_id`, the `formatted` text, the `turns` parsed from it, the unescaped `loss_text` selected
        by the loss mask, `n_tokens` and `tree_id`. Text round-trips exactly unless the tokenizer normalizes it.
        Decoding fails if a conversation's position ids are not consecutive from 0.
        """

        def decode_batches(batches: Batches) -> Batches:
            codec = _ChatCodec(self.tokenizer.transducer(), self.tokenizer.control_ids)
            rows, buffered_size = [], 0
            for batch in batches:
                for batch_slice in _slice_by_size(
                    batch, batch["token_ids"].value_lengths().to_numpy()
                ):
                    for row in _decode_conversations(batch_slice, self.template, codec):
                        rows.append(row)
                        if (
                            buffered_size := buffered_size + len(row["formatted"])
                        ) >= SLICE_SIZE:
                            yield pa.RecordBatch.from_pylist(rows, _DECODED_SCHEMA)
                            rows, buffered_size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _DECODED_SCHEMA)

        decoded_df = map_batches(
            trees_df.select(*_TREE_SCHEMA.names),
            decode_batches,
            from_arrow_schema(_DECODED_SCHEMA),
        )
        return decoded_df.selectExpr(
            "explode(conv_ids) AS conv_id", "* EXCEPT (conv_ids)"
        )


class _ChatCodec:
    """Encodes delimiters and text separately so that no token crosses a turn or loss mask boundary."""

    def __init__(self, transducer: PieceTransducer, control_ids: dict[str, int]):
        self._transducer = transducer
        self._names = pa.array(control_ids.keys(), pa.string())
        self._ids = pa.array(
            [[token_id] for token_id in control_ids.values()], pa.list_(pa.int32())
        )

    def encode(self, rendered_parts: list[str]) -> pa.ListArray:
        """Return the token ids for each part of the rendered turns. Only delimiters can map to control tokens."""
        parts = pa.array(rendered_parts, pa.string())
        control_ids = self._ids.take(pc.index_in(parts, self._names))
        is_control = pc.and_(control_ids.is_valid(), np.arange(len(parts)) % 3 != 1)
        return pc.if_else(is_control, control_ids, self._transducer.encode(parts))

    def decode(
        self, token_ids: pa.Array, offsets: np.ndarray, spell_controls: bool
    ) -> np.ndarray:
        """Decode the tokens between each pair of consecutive offsets."""
        token_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids)
        texts = self._transducer.decode(token_lists)
        if spell_controls:
            single_token_ids = token_ids.take(
                pa.array(offsets[:-1], mask=np.diff(offsets) != 1)
            )
            texts = pc.coalesce(
                self._names.take(pc.index_in(single_token_ids, self._ids.flatten())),
                texts,
            )
        return to_object_array(texts)


def _slice_by_size(batch: pa.RecordBatch, sizes: np.ndarray) -> Batches:
    _, starts, counts = np.unique(
        np.cumsum(sizes) // SLICE_SIZE, return_index=True, return_counts=True
    )
    return map(batch.slice, starts, counts)


def _encode_trees(
    trees: pa.RecordBatch, template: ChatTemplate, codec: _ChatCodec
) -> pa.RecordBatch:
    branches = trees["branches"].flatten()
    turns = branches.field("turns").flatten()
    roles, texts = (to_object_array(turns.field(name)) for name in ("role", "text"))
    encoded = codec.encode(
        [part for turn in map(template.render, roles, texts) for part in turn]
    )
    part_sizes = encoded.value_lengths().to_numpy()

    turn_part_sizes = iter(part_sizes.reshape(-1, 3).tolist())
    branch_specs = zip(
        *(
            column.to_pylist()
            for column in (
                *branches.flatten()[:2],
                branches.field("turns").value_lengths(),
            )
        )
    )
    branch_counts = trees["branches"].value_lengths().to_pylist()
    nodes, conversations = zip(
        *(
            _build_tree(islice(branch_specs, count), turn_part_sizes)
            for count in branch_counts
        )
    )

    node_sizes = part_sizes.reshape(-1, 3).sum(axis=1)
    position_shifts = np.array(
        [node["position"] for tree in nodes for node in tree]
    ) - (np.cumsum(node_sizes) - node_sizes)
    position_ids = (
        np.arange(node_sizes.sum()) + np.repeat(position_shifts, node_sizes)
    ).astype(np.int32)
    part_loss_mask = np.outer(
        [role in template.trained_roles for role in roles],
        [False, True, template.trains_closing],
    )
    offsets = np.cumulative_sum(
        [tree[-1]["end"] for tree in nodes], include_initial=True
    ).astype(np.int32)
    token_columns = (
        encoded.flatten(),
        position_ids,
        np.repeat(part_loss_mask.ravel(), part_sizes),
    )
    list_columns = (
        pa.ListArray.from_arrays(offsets, values) for values in token_columns
    )
    return pa.record_batch(
        [trees["tree_id"], *list_columns, list(nodes), list(conversations)],
        schema=_TREE_SCHEMA,
    )


def _build_tree(
    branches: Iterator[tuple[int, int, int]], part_sizes: Iterator[list[int]]
) -> tuple[list[dict], list[dict]]:
    """Build a tree's nodes and conversations from (conversation id, shared turn count, new turn count) branches."""
    nodes, conversations, path = [], [], []
    for conv_id, num_shared, num_new in branches:
        del path[num_shared:]
        for _ in range(num_new):
            start = nodes[-1]["end"] if nodes else 0
            opening_len, text_len, closing_len = next(part_sizes)
            offsets = (
                start,
                start + opening_len,
                start + opening_len + text_len,
                start + opening_len + text_len + closing_len,
            )
            parent = path[-1] if path else None
            ancestors = _attention_intervals(nodes[parent]) if path else []
            position = sum(
                interval["end"] - interval["start"] for interval in ancestors
            )
            path.append(len(nodes))
            nodes.append(
                dict(
                    zip(_OFFSET_FIELDS, offsets),
                    parent=parent,
                    uses=0,
                    ancestors=ancestors,
                    position=position,
                )
            )
        nodes[path[-1]]["uses"] += 1
        conversations.append({"conv_id": conv_id, "last_node": path[-1]})
    for node in reversed(nodes[1:]):
        nodes[node["parent"]]["uses"] += node["uses"]
    return nodes, conversations


def _attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors. Adjacent ones are merged, so a linear chain has one."""
    *earlier, last = node["ancestors"] or [
        {"start": node["start"], "end": node["start"]}
    ]
    if last["end"] == node["start"]:
        return [*earlier, {"start": last["start"], "end": node["end"]}]
    return [*earlier, last, {"start": node["start"], "end": node["end"]}]


def _split_oversized_trees(trees: pa.RecordBatch, max_tokens: int) -> Batches:
    within_limit = trees["token_ids"].value_lengths().to_numpy() <= max_tokens
    yield trees.filter(within_limit)
    for row_index in np.flatnonzero(~within_limit):
        (tree,) = trees.slice(row_index, 1).to_pylist()
        for branches, node_ids in _group_by_token_limit(tree, max_tokens):
            yield pa.RecordBatch.from_pylist(
                [_extract_subtree(tree, branches, node_ids)], _TREE_SCHEMA
            )


def _group_by_token_limit(
    tree: dict, max_tokens: int
) -> Iterator[tuple[list[tuple[int, int, int]], list[int]]]:
    """Greedily group consecutive conversations up to `max_tokens`, yielding each group's branches and node ids."""
    nodes, branches, node_ids, num_tokens = tree["nodes"], [], set(), 0
    lengths = np.array([node["end"] - node["start"] for node in nodes])
    for conversation in tree["conversations"]:
        path = [conversation["last_node"]]
        while (parent := nodes[path[-1]]["parent"]) is not None:
            path.append(parent)
        new_node_ids = [node_id for node_id in path if node_id not in node_ids]
        if (
            branches
            and new_node_ids
            and num_tokens + lengths[new_node_ids].sum() > max_tokens
        ):
            yield branches, sorted(node_ids)
            branches, node_ids, num_tokens, new_node_ids = [], set(), 0, path
        branches.append(
            (conversation["conv_id"], len(path) - len(new_node_ids), len(new_node_ids))
        )
        node_ids.update(new_node_ids)
        num_tokens += lengths[new_node_ids].sum()
    yield branches, sorted(node_ids)


def _extract_subtree(
    tree: dict, branches: list[tuple[int, int, int]], node_ids: list[int]
) -> dict:
    """Extract a subtree without re-encoding. Position ids are unchanged because every node keeps all its ancestors."""
    offsets = [
        [tree["nodes"][node_id][field] for field in _OFFSET_FIELDS]
        for node_id in node_ids
    ]
    nodes, conversations = _build_tree(iter(branches), iter(np.diff(offsets).tolist()))
    token_columns = {
        name: [value for start, *_, end in offsets for value in tree[name][start:end]]
        for name in ("token_ids", "position_ids", "loss_mask")
    }
    return {
        "tree_id": conversations[0]["conv_id"],
        **token_columns,
        "nodes": nodes,
        "conversations": conversations,
    }


def _decode_conversations(
    trees: pa.RecordBatch, template: ChatTemplate, codec: _ChatCodec
) -> Iterator[dict]:
    """Yield decoded conversations. Each turn part and loss mask run is decoded once and reused where shared."""
    token_ids = trees["token_ids"].flatten()
    position_ids = trees["position_ids"].flatten().to_numpy()
    tree_offsets = np.cumulative_sum(
        trees["token_ids"].value_lengths().to_numpy(), include_initial=True
    )
    nodes = trees["nodes"].flatten()
    part_starts = np.column_stack([nodes.field(name) for name in _OFFSET_FIELDS[:3]])
    part_offsets = np.append(
        part_starts
        + np.repeat(tree_offsets[:-1], trees["nodes"].value_lengths().to_numpy())[
            :, None
        ],
        len(token_ids),
    )
    part_texts = codec.decode(token_ids, part_offsets, spell_controls=True)
    loss_mask = trees["loss_mask"].flatten().to_numpy(zero_copy_only=False)
    run_starts, run_ends = (
        np.flatnonzero(np.diff(loss_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .T.copy()
    )
    run_offsets = np.cumulative_sum(run_ends - run_starts, include_initial=True)
    run_texts = codec.decode(
        token_ids.filter(loss_mask), run_offsets, spell_controls=False
    )

    def select_in_spans(
        spans: list[tuple[int, int]], texts: np.ndarray, offsets: np.ndarray
    ) -> list[str]:
        return [
            text
            for start, end in np.searchsorted(offsets, spans)
            for text in texts[start:end]
        ]

    columns = (trees[name].to_pylist() for name in ("tree_id", "conversations"))
    for row_index, (tree_offset, tree_id, conversations) in enumerate(
        zip(tree_offsets, *columns)
    ):
        conv_ids_by_last_node = defaultdict(list)
        for conversation in conversations:
            conv_ids_by_last_node[conversation["last_node"]].append(
                conversation["conv_id"]
            )
        for node_id, conv_ids in conv_ids_by_last_node.items():
            spans = [
                (tree_offset + interval["start"], tree_offset + interval["end"])
                for interval in _attention_intervals(
                    trees["nodes"][row_index][node_id].as_py()
                )
            ]
            attended_positions = np.concatenate(
                [position_ids[start:end] for start, end in spans]
            )
            if not np.array_equal(
                attended_positions, np.arange(len(attended_positions))
            ):
                raise ValueError(
                    f"the position ids of conversation {conv_ids[0]} do not count up from 0"
                )
            formatted = "".join(select_in_spans(spans, part_texts, part_offsets))
            loss_text = "".join(
                map(template.unescape, select_in_spans(spans, run_texts, run_starts))
            )
            values = (
                conv_ids,
                formatted,
                list(template.parse(formatted)),
                loss_text,
                len(attended_positions),
                tree_id,
            )
            yield dict(zip(_DECODED_SCHEMA.names, values))
