-- Hard negatives of every hundredth row of embeddings.
with vectors as (
    select vec_id, label, list_transform(embedding, lambda v: floor(256 * v::double)) as x
    from embeddings
    where label is not null and embedding is not null
      and len(list_filter(embedding, lambda v: v is null or not isfinite(v))) = 0
),
pairs as (
    select a.vec_id as anchor_id, b.vec_id, a.label = b.label as same, list_dot_product(a.x, b.x)::bigint as score
    from vectors a, vectors b
    where a.vec_id % 100 = 0 and a.vec_id <> b.vec_id
),
positives as (
    select anchor_id, vec_id as positive_id, score as positive_score from pairs where same
    qualify row_number() over (partition by anchor_id order by score desc, vec_id) <= 5
)
select anchor_id, positive_id,
       row_number() over (partition by anchor_id, positive_id order by score desc, vec_id) as rank,
       vec_id as negative_id, positive_score, score as negative_score
from positives join pairs using (anchor_id)
where not same and 80 * positive_score <= 100 * score and score <= positive_score
qualify rank <= 5
