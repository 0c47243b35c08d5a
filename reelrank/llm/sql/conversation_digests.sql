WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS speaker, coalesce(text, '') AS said,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, speaker, said) - 1 AS place
    FROM conversations
),
marked AS (
    SELECT *, place = 0 AS is_first,
        is_first
            OR speaker != lag(speaker) OVER (PARTITION BY conv_id ORDER BY place) AS starts_message,
        '[<\[]\\*(/?s>|(TURN|REPLY|/?SYS|/?INST|/?ROLE)\])' AS control,
        CASE speaker
            WHEN 'system' THEN length('[SYS][/SYS]')
            WHEN 'user' THEN length('[INST][/INST]')
            WHEN 'assistant' THEN length('[REPLY]</s>')
            ELSE length('[ROLE][TURN][/ROLE]' || speaker) + len(regexp_extract_all(speaker, control))
        END AS marker_chars
    FROM turns
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY place)) AS turns_sha256,
    sum(if(speaker = 'assistant', length(said), 0))::BIGINT AS loss_chars,
    sha256(string_agg(if(speaker = 'assistant', said, ''), '' ORDER BY place)) AS loss_sha256,
    sum(
        if(is_first, length('<s>'), 0) + if(starts_message, marker_chars, length('[TURN]'))
        + length(said) + len(regexp_extract_all(said, control))
    )::BIGINT AS formatted_chars,
    count(*) FILTER (starts_message) AS n_messages
FROM marked
GROUP BY conv_id
