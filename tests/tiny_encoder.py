"""A minimal test encoder: a word-level tokenizer and an ONNX graph that looks up one embedding per token.

The graph's few protobuf fields are serialized directly, since the ``onnx`` package is not required for inference.
"""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers, processors

FLOAT, INT64 = 1, 7


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number, *values):
    encoded = b""
    for value in values:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_value_info(name, elem_type):
    return _encode_field(1, name) + _encode_field(
        2, _encode_field(1, _encode_field(1, elem_type))
    )


def _encode_node(op_type, inputs, output, *attributes):
    return (
        _encode_field(1, *inputs)
        + _encode_field(2, output)
        + _encode_field(4, op_type)
        + _encode_field(5, *attributes)
    )


def write_encoder(encoder_dir, embeddings, summed):
    """Write an encoder that outputs per-token embeddings or, if ``summed``, their sum over the sequence.

    ``embeddings`` maps tokens to vectors. Its first key must be the unknown token and its second the start token.
    """
    encoder_dir = Path(encoder_dir)
    encoder_dir.mkdir(parents=True)
    unk_token, bos_token, *_ = embeddings
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(embeddings)}, unk_token
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.TemplateProcessing(
        f"{bos_token} $A", special_tokens=[(bos_token, 1)]
    )
    tokenizer.save(str(encoder_dir / "tokenizer.json"))

    embedding_table = np.array(list(embeddings.values()), "<f4")
    nodes = [_encode_node("Gather", ["table", "input_ids"], "states")]
    if summed:
        cast_attr = (
            _encode_field(1, "to") + _encode_field(3, FLOAT) + _encode_field(20, 2)
        )
        equation_attr = (
            _encode_field(1, "equation")
            + _encode_field(4, "btc,bt->bc")
            + _encode_field(20, 3)
        )
        nodes.append(_encode_node("Cast", ["attention_mask"], "mask", cast_attr))
        nodes.append(_encode_node("Einsum", ["states", "mask"], "sums", equation_attr))
    graph = (
        _encode_field(1, *nodes)
        + _encode_field(2, "lookup")
        + _encode_field(
            5,
            _encode_field(1, *embedding_table.shape)
            + _encode_field(2, FLOAT)
            + _encode_field(8, "table")
            + _encode_field(9, embedding_table.tobytes()),
        )
        + _encode_field(
            11,
            _encode_value_info("input_ids", INT64),
            _encode_value_info("attention_mask", INT64),
        )
        + _encode_field(12, _encode_value_info("sums" if summed else "states", FLOAT))
    )
    (encoder_dir / "model.onnx").write_bytes(
        _encode_field(1, 8)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 17))
    )
    return str(encoder_dir)
