"""SQL builders that patch an athlete document with an issue, both variants. Unknown keys are also merged."""

from __future__ import annotations


def apply_issue(document: str, issue: str, general_labels: str) -> str:
    """Build SQL that applies `issue` and returns a struct of the patched `document` and the `outcome`.

    Entry changes are upserted into the events named by the issue. If it names no event, or a label in the array
    `general_labels`, they apply to all events. If there is no event to update, the outcome is `unplaced`.
    """
    data = f"try_variant_get({issue}, '$.data')"
    event = f"try_variant_get({issue}, '$.event')"
    event_names = f"coalesce({_get_array(event)}, array(coalesce(try_variant_get({event}, '$.name'), {event})))"
    is_target = f"{_is_object('entry')} AND (is_general OR array_contains(names, {_get_string('entry', '$.event')}))"
    patched_entry = f"aggregate(changes, entry, (so_far, change) -> {_deep_merge('so_far', 'change', 'event')})"
    bindings = {
        "changes": f"filter(coalesce({_get_array(data, '$.events')}, array()), item -> {_is_object('item')})",
        "names": f"array_compact(transform({event_names}, item -> {_get_string('item')}))",
        "is_general": f"size(names) = 0 OR arrays_overlap(names, {general_labels})",
        "held": f"coalesce({_get_array(document, '$.events')}, array())",
        "absent": f"array_except(names, {general_labels} || transform(held, item -> {_get_string('item', '$.event')}))",
        "entries": "held || transform(absent, name -> to_variant_object(map('event', name)))",
        "is_placed": f"size(changes) > 0 AND exists(entries, entry -> {is_target})",
        "person": f"if({_is_object(data)}, {_deep_merge(document, data, 'id', 'events')}, {document})",
    }
    events = f"map('events', to_variant_object(transform(entries, entry -> if({is_target}, {patched_entry}, entry))))"
    result = f"""struct(
        if(is_placed, {_upsert_members("person", events)}, person) AS document,
        CASE WHEN NOT {_is_object(data)} THEN 'no_data'
             WHEN is_placed THEN if(size(absent) > 0, 'event_added', 'applied')
             WHEN to_json(try_variant_get({data}, '$.events')) NOT IN ('null', '[]') THEN 'unplaced'
             ELSE 'applied' END AS outcome
    )"""
    for name, value in reversed(bindings.items()):
        result = _bind_once(name, value, result)
    return result


def _deep_merge(target: str, patch: str, *ignored_keys: str) -> str:
    """Build SQL to deep-merge `patch` into `target`: objects merge by key, nulls are ignored, other values overwrite.

    The members of `patch` are paired with those of `target` breadth-first, then the objects are
    rebuilt bottom-up, so one expression handles any nesting depth.
    """
    ignored_keys_sql = ", ".join(f"'{key}'" for key in ignored_keys)
    root = f"to_variant_object(map_filter({_get_members(patch)}, (key, value) -> key NOT IN ({ignored_keys_sql})))"
    child = f"struct(i AS parent, member.key AS key, {_get_members('node.old')}[member.key] AS old, member.value AS new)"
    children = f"transform(map_entries({_get_members('node.new')}), member -> {child})"
    levels_bottom_up = f"""aggregate(
        sequence(1, {_object_depth(patch)}),
        array(array(struct(0 AS parent, '' AS key, {target} AS old, {root} AS new))),
        (levels, depth) -> array(flatten(transform(levels[0], (node, i) -> {children}))) || levels
    )"""
    merged_children = "map_from_entries(filter(below, done -> done.parent = i AND done.member.value IS NOT NULL).member)"
    value = f"""CASE WHEN is_variant_null(node.new) THEN node.old
                     WHEN {_is_object("node.new")} THEN {_upsert_members("node.old", merged_children)} ELSE node.new END"""
    merged_node = f"struct(node.parent AS parent, struct(node.key AS key, {value} AS value) AS member)"
    empty_level = "cast(array() AS array<struct<parent: int, member: struct<key: string, value: variant>>>)"
    root_level = f"aggregate({levels_bottom_up}, {empty_level}, (below, nodes) -> transform(nodes, (node, i) -> {merged_node}))"
    return f"{root_level}[0].member.value"


def _object_depth(value: str) -> str:
    braces = (
        rf"""regexp_replace(to_json({value}), r'"(?:[^"\\]++|\\.)*+"|[^{{}}"]++', '')"""
    )
    depth_update = "if(brace = '{', array(at[0] + 1, greatest(at[0] + 1, at[1])), array(at[0] - 1, at[1]))"
    return (
        f"aggregate(split({braces}, ''), array(0, 0), (at, brace) -> {depth_update})[1]"
    )


def _get_members(value: str) -> str:
    return f"coalesce(try_variant_get({value}, '$', 'map<string, variant>'), map())"


def _upsert_members(value: str, members: str) -> str:
    return f"to_variant_object(map_zip_with({_get_members(value)}, {members}, (key, old, new) -> coalesce(new, old)))"


def _bind_once(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _get_array(value: str, path: str = "$") -> str:
    return f"try_variant_get({value}, '{path}', 'array<variant>')"


def _is_object(value: str) -> str:
    return f"(try_variant_get({value}, '$', 'struct<>') IS NOT NULL)"


def _get_string(value: str, path: str = "$") -> str:
    item = f"try_variant_get({value}, '{path}')"
    return f"if(schema_of_variant({item}) = 'STRING', string({item}), NULL)"
