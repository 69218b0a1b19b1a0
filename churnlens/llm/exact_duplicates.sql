-- Documents whose texts are equal without ASCII white space, and the one of each group that stays.
with plain as (
    select doc_id, length(coalesce(text, '')) as n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as plain
    from documents
),
placed as (
    select doc_id, plain,
           first_value(doc_id) over (partition by plain order by n_chars desc, doc_id) as keep_id,
           count(*) over (partition by plain) as group_size
    from plain
)
select doc_id, keep_id, group_size, doc_id = keep_id as kept, sha256(plain) as text_sha256
from placed
