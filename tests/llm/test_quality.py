"""Quality rules against a plain count, and the classifier on held-out texts made up here."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from roadwatch.llm import quality_model, quality_rules

WORDS = "the of and road closed traffic slow near bridge today after rain crews report delays on main street".split()


def prose(seed, n=80):
    rng = random.Random(seed)
    return ". ".join(" ".join(rng.choices(WORDS, k=8)) for _ in range(n // 8))


def measures(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice, lines = Counter(windows), [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    covered = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n\t ", "a", "a b", "a b c a b c a", "x\xa0y z\x85 w", "l\nl\n\nl\n m", "é # & < |", prose(1), prose(1),
             "spam " * 90, "#tag# &&& " * 40, prose(2, 8000)]
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")


def test_measures_equal_a_plain_count(docs):
    judged = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    for r in docs.collect():
        found = judged[r["doc_id"]]
        assert (found["n_words"], found["word_chars"], found["n_symbols"], found["n_dup_lines"],
                found["n_repeat_words"]) == measures(r["text"]), r["text"] and r["text"][:40]


def test_prose_is_kept_and_noise_is_not(docs):
    kept = quality_rules.keep(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} <= {9, 10, 13} and {9, 10} <= {r["doc_id"] for r in kept.collect()}
    assert quality_rules.keep(docs.limit(0)).count() == 0


def test_scripts_without_spaces_are_judged_fairly(spark):
    # Sentences made up for the test: places and events combined, one sentence a line.
    places = ["市中心的主要道路", "河边的旧桥附近", "火车站前的广场", "北部的高速公路", "大学旁边的隧道", "机场方向的车道", "东区的十字路口", "港口的入口"]
    events = ["今天早上发生了交通事故", "因为下雨而行驶缓慢", "正在进行道路维修工程", "晚上将会暂时关闭", "已经恢复了正常通行", "车辆排队超过两公里", "公共汽车需要绕行"]
    text = "\n".join(f"{p}{e}。" for p in places for e in events)
    docs = spark.createDataFrame([(1, text), (2, text.replace("\n", "")), (3, "x" * 40 + " " + prose(4).replace(" ", "the"*9 + " "))],
                                 "doc_id long, text string")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(docs).collect()}
    assert kept == {1: True, 2: False, 3: False}  # the second counts as a single word, the third has overlong ones


def test_clean_texts_of_other_languages_are_kept(spark):
    # Reports made up for the test; each runs on without repeating itself.
    texts = [
        "Wczoraj wieczorem na moście nad rzeką doszło do wypadku, który nie był groźny, ale ruch się zatrzymał. Policja podała, że "
        "jest już po wszystkim i kierowcy mogą jechać dalej. Drogowcy pracują od rana przy torach, dlatego autobusy jeżdżą objazdem "
        "przez centrum miasta. Mieszkańcy pytają, jak długo potrwa remont, bo korki są coraz większe i trudno dojechać do pracy.",
        "Вчера вечером на мосту через реку произошла авария, но никто не пострадал. Полиция сообщила, что движение уже открыто и "
        "водители могут ехать дальше. Дорожные рабочие с утра чинят рельсы, поэтому автобусы идут в объезд через центр города. "
        "Жители спрашивают, как долго продлится ремонт, потому что пробки растут и добраться до работы трудно даже ранним утром.",
        "Dün akşam nehrin üzerindeki köprüde bir kaza oldu ama kimse yaralanmadı. Polis yolun açıldığını ve sürücülerin devam "
        "edebileceğini söyledi. İşçiler sabahtan beri rayları onarıyor, bu yüzden otobüsler şehir merkezinden geçiyor. Mahalle "
        "sakinleri onarımın ne kadar süreceğini soruyor, çünkü trafik her gün daha da artıyor ve işe gitmek çok zor oluyor artık.",
        "وقع حادث مساء أمس على الجسر فوق النهر ولم يصب أحد بأذى. قالت الشرطة إن الطريق مفتوح الآن ويمكن للسائقين المتابعة. يعمل "
        "العمال منذ الصباح على إصلاح السكة لذلك تمر الحافلات عبر وسط المدينة. يسأل السكان كم سيستمر الإصلاح لأن الازدحام يزداد كل "
        "يوم وأصبح الوصول إلى العمل صعبا حتى في ساعات الفجر الأولى من الأسبوع الحالي.",
        " ".join(f"xq{i}z" for i in range(90))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judged = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality_rules.judge(docs).collect()}
    assert judged == {0: (False, True), 1: (False, True), 2: (False, True), 3: (False, True), 4: (False, False)}


def test_the_classifier_tells_held_out_noise_from_prose(spark):
    noise = lambda seed: " ".join(w + "%%%" for w in prose(seed).split())
    rows = [(i, noise(i) if i % 3 == 0 else prose(i), int(i % 3 > 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = quality_model.train(table.drop("label"), table.where("doc_id < 600").select("doc_id", "label"))
    scored = quality_model.score(table.where("doc_id >= 600"), weights).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in scored]) > 0.98


def test_odd_texts_are_scored_and_no_labels_give_even_scores(docs):
    none = docs.limit(0).selectExpr("doc_id", "1 AS label")
    weights = quality_model.train(docs, none)
    rows = quality_model.score(docs, weights).collect()
    assert len(rows) == 14 and {r["score"] for r in rows} == {0.5}
