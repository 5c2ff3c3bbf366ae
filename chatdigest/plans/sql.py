"""Shared DuckDB fragments for the plans' reference queries. Each table is exposed as a view of the same name.

The logic is implemented independently of the Spark code, so comparing their results is a meaningful test.
"""

USABLE_EPOCH = '"timestamp" >= 0 AND "timestamp" < 253402300800'


def words(text: str) -> str:
    """Build an expression that splits text on whitespace into a list of words."""
    return rf"regexp_extract_all({text}, '[^ \t\n\r\f\x0B]+')"


def summary(text: str) -> str:
    """Build an expression for the lead summary of a text."""
    end_flags = "list_transform(w, lambda word, i: i >= 10 AND right(word, 1) IN ('.', '!', '?'))"
    lead = f"array_to_string(w[1:least(150, coalesce(list_position({end_flags}, true), 150))], ' ')"
    return f"""CASE WHEN coalesce({text}, '') = '' THEN 'No text'
        ELSE coalesce(list_transform([{words(text)}], lambda w: {lead})[1], '') END"""


def tokens(text: str) -> str:
    """Build an expression that tokenises text into a list of lowercase terms, including stop words."""
    word_pattern = r"[\p{L}\p{M}\p{N}_]+"
    return (
        f"regexp_extract_all(lower({text}), '{word_pattern}(?:[''’.]{word_pattern})*')"
    )


def explode_terms(table: str, text_col: str = "summary") -> str:
    """Build a subquery that explodes a text column into one row per distinct ``term``, excluding stop words."""
    return f"""(SELECT * FROM (SELECT *, unnest(list_distinct({tokens(text_col)})) AS term FROM {table})
        WHERE term NOT IN (SELECT word FROM stop_words))"""


def to_rome_time(millis: str) -> str:
    """Build an expression that converts Unix milliseconds to Europe/Rome local time."""
    return f"timezone('Europe/Rome', timezone('UTC', epoch_ms({millis})))"


def enriched(messages: str) -> str:
    """Build a subquery that enriches flattened messages with a summary, lengths, local time and ``event_ms``."""
    offset = f"(epoch_ms({to_rome_time('event_ms')}) - event_ms) // 3600000"
    return f"""(
        SELECT * REPLACE (strftime({to_rome_time("event_ms")}, '%Y-%m-%dT%H:%M:%S.000+0') || ({offset}) AS "timestamp"),
               length(text)::INT AS text_length, length(summary)::INT AS summary_length
        FROM (SELECT *, {summary("text")} AS summary,
                     CASE WHEN {USABLE_EPOCH} THEN floor("timestamp")::BIGINT * 1000 END AS event_ms
              FROM {messages}))"""


def top_n(
    table: str, order_by: str, n: int, partition_by: str = "", rank_col: str = "rank"
) -> str:
    """Build a subquery for the top ``n`` rows and their rank, overall or per partition."""
    window = (
        f"{'PARTITION BY ' + partition_by if partition_by else ''} ORDER BY {order_by}"
    )
    return f"(SELECT *, (row_number() OVER ({window}))::INT AS {rank_col} FROM {table} QUALIFY {rank_col} <= {n})"


def _json_number(
    path: str, sql_type: str, json_types: str = "'BIGINT', 'UBIGINT'"
) -> str:
    return f"""CASE WHEN json_type(payload, '$.{path}') IN ({json_types})
        THEN try_cast(payload ->> '$.{path}' AS {sql_type}) END"""


MESSAGE_COLUMNS = 'id_message, text, username, id_sender, chat, id_chat, "timestamp"'

MESSAGES = "(SELECT *, sender.username AS username, sender.id_sender AS id_sender FROM chat_messages)"

DECODED = f"""(
    SELECT record_offset, appended_at, value, payload IS NOT NULL AS readable,
           {_json_number("id_message", "INT")} AS id_message,
           payload ->> '$.text' AS text,
           coalesce(json_type(payload, '$.sender') = 'OBJECT', false) AS has_sender,
           payload ->> '$.sender.username' AS username,
           {_json_number("sender.id_sender", "BIGINT")} AS id_sender,
           payload ->> '$.chat' AS chat,
           {_json_number("id_chat", "BIGINT")} AS id_chat,
           {_json_number("timestamp", "DOUBLE", "'BIGINT', 'UBIGINT', 'DOUBLE'")} AS "timestamp"
    FROM (SELECT *, CASE WHEN json_valid(decode(value)) AND regexp_matches(decode(value), '^\\s*[{{]')
                         THEN decode(value) END AS payload
          FROM topic_records))"""

CHAT_NAME = "coalesce(message.chat.title, nullif(concat_ws(' ', message.chat.first_name, message.chat.last_name), ''))"

PRODUCED = f"""(
    SELECT message.message_id AS id_message, message.text AS text,
           message.from_user.username AS username, message.from_user.id AS id_sender,
           {CHAT_NAME} AS chat, message.chat.id AS id_chat, epoch_us(message.date) / 1e6 AS "timestamp"
    FROM bot_updates WHERE message.text IS NOT NULL)"""

VERSIONS = """(
    SELECT message.chat.id AS id_chat, message.message_id AS id_message, update_id, false AS edited,
           NULL AS edit_date, message.text AS text
    FROM bot_updates WHERE message.text IS NOT NULL
    UNION ALL
    SELECT edited_message.chat.id, edited_message.message_id, update_id, true,
           edited_message.edit_date, edited_message.text
    FROM bot_updates WHERE edited_message.text IS NOT NULL)"""

DOCUMENTS = """(
    SELECT *, sender IS NOT NULL AS has_sender, sender.username AS username, sender.id_sender AS id_sender,
           epoch_ms(try_strptime(replace("timestamp", 'Z', '+00'), '%Y-%m-%dT%H:%M:%S.%g%z')) AS event_ms
    FROM message_index)"""

TIMESTAMPED_DOCUMENTS = f"(SELECT * FROM {DOCUMENTS} WHERE event_ms IS NOT NULL)"

HAS_KEY = "id_chat IS NOT NULL AND id_message IS NOT NULL"

ANSWERABLE = f"(SELECT * FROM {DOCUMENTS} WHERE event_ms > 0 AND {HAS_KEY} AND summary IS NOT NULL)"

REPLIES = f"""(
    SELECT doc_seq, id_chat AS chat_id, id_message AS reply_to_message_id, summary AS text, event_ms
    FROM {ANSWERABLE})"""


def deduplicate_messages(table: str, order_by: str) -> str:
    """Build a subquery that keeps the first row per message key by ``order_by``, dropping null keys."""
    return f"""(SELECT * FROM {table} WHERE {HAS_KEY}
        QUALIFY row_number() OVER (PARTITION BY id_chat, id_message ORDER BY {order_by}) = 1)"""


LATEST_DOCUMENTS = f"(SELECT * FROM {deduplicate_messages(DOCUMENTS, 'doc_seq DESC')} WHERE event_ms IS NOT NULL)"

LOG_LINE = r"""replace(replace(
    'id_message: ' || coalesce(id_message::VARCHAR, 'null') || ', text: ' || coalesce(text, 'null')
    || ', sender: ' || CASE WHEN has_sender
        THEN json_object('username', username, 'id_sender', id_sender)::VARCHAR ELSE 'null' END
    || ', chat: ' || coalesce(chat, 'null') || ', id_chat: ' || coalesce(id_chat::VARCHAR, 'null')
    || ', timestamp: ' || coalesce("timestamp", 'null') || ', Summary: ' || coalesce(summary, 'null'),
    chr(10), '\n'), chr(13), '\r')"""
