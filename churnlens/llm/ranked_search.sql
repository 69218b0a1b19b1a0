-- The ten highest-scoring documents of each benchmark item.
with words as (
    select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[0-9a-z\x{80}-\x{10FFFF}]+')) as term
    from documents
),
counts as (select doc_id, term, count(*) as tf from words group by all),
lengths as (select doc_id, count(*) as n from words group by all),
totals as (select count(*) as docs, sum(n)::bigint as terms from lengths),
asked as (
    select distinct item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+')) as term
    from benchmark
),
weights as (
    select term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::bigint as w
    from counts, totals group by term
),
scores as (
    select item_id, doc_id,
           sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::bigint as score
    from asked join counts using (term) join weights using (term) join lengths using (doc_id), totals
    group by all
)
select item_id, row_number() over (partition by item_id order by score desc, doc_id) as rank, doc_id, score
from scores where score > 0
qualify rank <= 10
